"""Priority resolution and overlap detection for date ranges that share a key.

A range runs from `valid_from` to `valid_until` inclusive; a null `valid_until` is open-ended. Ranges with a
null start or reversed bounds are empty.

A self-join of each key's ranges would be quadratic. Instead, the key's distinct bounds split its timeline
into numbered *slots* (elementary intervals), and each range is decomposed into a few nodes of a segment tree
over those slots. Node `(level, node)` covers the `2 ** level` slots starting at `node << level`.
This takes O(n log n) work and uses only equi-joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierbook.functions import ColumnOrName, as_column
from tierbook.operators.joins import lookup_join, pair_up
from tierbook.operators.staging import materialize

_OPEN_END_DAY = 2**31 - 1


def covers(day: ColumnOrName) -> Column:
    """Return whether the row's date range includes `day`."""
    day = as_column(day)
    return (F.col("valid_from") <= day) & (
        F.col("valid_until").isNull() | (day <= F.col("valid_until"))
    )


def _with_bounds(ranges: DataFrame) -> DataFrame:
    """Drop empty ranges and add `_start` (inclusive) and `_stop` (exclusive) as epoch days."""
    stop = F.coalesce(F.unix_date("valid_until") + 1, F.lit(_OPEN_END_DAY))
    return ranges.filter(covers("valid_from")).withColumns(
        {"_start": F.unix_date("valid_from"), "_stop": stop}
    )


def _explode_tree_levels(slot_count: Column) -> Column:
    """Generate a row per tree level whose nodes span at most `slot_count` slots, always including level 0."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(slot_count)) - 1))


def _explode_covering_nodes(ranges: DataFrame) -> DataFrame:
    """Explode each range into the segment tree nodes that exactly cover its slots `[_low, _high)`.

    At each level, these are the outermost nodes inside the range whose parents extend beyond it. A level
    with no such nodes yields one row with a null `_node`.
    """
    first_node = F.expr("shiftright(_low - 1, _level) + 1")
    last_node = F.expr("shiftright(_high, _level) - 1")
    boundary_nodes = F.array(
        F.when(first_node % 2 == 1, first_node), F.when(last_node % 2 == 0, last_node)
    )
    return ranges.withColumn(
        "_level", _explode_tree_levels(F.col("_high") - F.col("_low"))
    ).withColumn(
        "_node",
        F.explode_outer(
            F.when(first_node <= last_node, F.array_compact(boundary_nodes))
        ),
    )


def flatten_ranges(
    ranges: DataFrame, keys: Sequence[str], priority_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Split each key's ranges into non-overlapping ones, taking the lowest `priority_col` for each day.

    `priority_col` must be unique. The result has `keys`, `valid_from`, `valid_until`, `priority_col` and
    `value_cols`. Ranges with identical bounds are deduplicated first, so the data one task processes per key
    is bounded by the distinct dates rather than the row count.
    """
    day_window = Window.partitionBy(*keys).orderBy("_day")
    bounds = (
        _with_bounds(ranges)
        .groupBy(*keys, "_start", "_stop")
        .agg(F.min(F.struct(priority_col, *value_cols)).alias("_claim"))
        .select(*keys, "_claim", F.explode(F.array("_start", "_stop")).alias("_day"))
        .withColumn("_low", F.dense_rank().over(day_window) - 1)
        .withColumn(
            "_high",
            F.max("_low").over(
                Window.partitionBy(*keys, F.col("_claim")[priority_col])
            ),
        )
    )
    # Also emit each bound as a leaf with a null `_claim` to record its slot's start day.
    covering_node = F.struct(
        "_level", "_node", "_claim", F.lit(None).cast("int").alias("_day")
    )
    leaf_node = F.struct(
        "_level", F.col("_low").alias("_node"), F.lit(None).alias("_claim"), "_day"
    )
    nodes = (
        _explode_covering_nodes(bounds)
        .select(
            *keys,
            F.inline(F.array(covering_node, F.when(F.col("_level") == 0, leaf_node))),
        )
        .filter(F.col("_node").isNotNull())
    )
    aggregates = [F.min("_claim").alias("_claim"), F.max("_day").alias("_day")]
    node_slots = F.expr(
        "sequence(shiftleft(_node, _level), shiftleft(_node + 1, _level) - 1)"
    )
    slots = (
        nodes.groupBy(*keys, "_level", "_node")
        .agg(*aggregates)
        .withColumn("_slot", F.explode(node_slots))
        .groupBy(*keys, "_slot")
        .agg(*aggregates)
    )
    slot_priority = F.col("_claim")[priority_col]
    return (
        slots.withColumn(
            "_unchanged",
            slot_priority.eqNullSafe(F.lag(slot_priority).over(day_window)),
        )
        .filter("NOT _unchanged")
        .withColumn(
            "_next_day", F.nullif(F.lead("_day").over(day_window), F.lit(_OPEN_END_DAY))
        )
        .filter(F.col("_claim").isNotNull())
        .select(
            *keys,
            F.date_from_unix_date("_day").alias("valid_from"),
            F.date_from_unix_date(F.col("_next_day") - 1).alias("valid_until"),
            "_claim.*",
        )
    )


def _index_multi_owner_ranges(
    ranges: DataFrame, keys: Sequence[str], owner_col: str
) -> DataFrame:
    """Return the ranges of multi-owner keys, with slot bounds `[_low, _high)` and the key's slot count `_slots`."""
    bounded = _with_bounds(ranges)
    key_window = Window.partitionBy(*keys)
    slots = (
        bounded.select(
            *keys, owner_col, F.explode(F.array("_start", "_stop")).alias("_day")
        )
        .groupBy(*keys, "_day")
        .agg(
            F.min(owner_col).alias("first_owner"), F.max(owner_col).alias("last_owner")
        )
        .withColumns(
            {
                "_slot": F.row_number().over(key_window.orderBy("_day")) - 1,
                "_slots": F.count("*").over(key_window) - 1,
                "contested": F.min("first_owner").over(key_window)
                != F.max("last_owner").over(key_window),
            }
        )
        .filter("contested")
    )
    starts = slots.select(
        *keys, F.col("_day").alias("_start"), F.col("_slot").alias("_low"), "_slots"
    )
    stops = slots.select(
        *keys, F.col("_day").alias("_stop"), F.col("_slot").alias("_high")
    )
    return lookup_join(
        lookup_join(bounded, starts, [*keys, "_start"], "inner"),
        stops,
        [*keys, "_stop"],
    )


def find_overlapping_ranges(
    ranges: DataFrame, keys: Sequence[str], id_col: str, owner_col: str
) -> DataFrame:
    """Return one row per pair of overlapping ranges with the same key and different owners.

    Each pair has structs `earlier` and `later`, ordered by start date. Two ranges overlap if the later one starts
    inside the earlier, that is, if exactly one of the earlier range's nodes covers the later range's first slot.
    Joining on distinct owners before joining their ranges avoids pairing disjoint or same-owner ranges,
    so the cost scales with the number of overlaps found.
    """
    indexed = materialize(
        _index_multi_owner_ranges(ranges, keys, owner_col), "contested-ranges"
    )
    node_keys = [*keys, "_level", "_node"]
    covering_nodes = _explode_covering_nodes(indexed).select(
        *node_keys,
        F.col(owner_col).alias("earlier_owner"),
        F.struct(*ranges.columns).alias("earlier"),
    )
    start_nodes = (
        indexed.withColumn("_level", _explode_tree_levels(F.col("_slots")))
        .withColumn("_node", F.expr("shiftright(_low, _level)"))
        .select(
            *node_keys,
            F.col(owner_col).alias("later_owner"),
            F.struct(*ranges.columns).alias("later"),
        )
    )
    later_owners = start_nodes.select(*node_keys, "later_owner").distinct()
    candidates = pair_up(covering_nodes, later_owners, node_keys).filter(
        F.col("earlier_owner") != F.col("later_owner")
    )

    def sort_key(side: str) -> Column:
        return F.struct(f"{side}.valid_from", f"{side}.{id_col}")

    is_ordered = sort_key("earlier") < sort_key("later")
    pairs = pair_up(
        materialize(candidates, "challenged-ranges"),
        start_nodes,
        [*node_keys, "later_owner"],
    )
    return pairs.filter(is_ordered).select("earlier", "later")
