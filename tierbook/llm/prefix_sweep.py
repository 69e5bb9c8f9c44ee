"""A sort-merge range join that matches keys to all their prefixes in another table.

UTF-8 never uses the bytes 0xFE and 0xFF. A prefix can therefore be represented as the interval from `prefix` to
`prefix + 0xFF`, and `key + 0xFE + salt` falls in exactly the intervals of the key's prefixes. The salt spreads hot
keys across partitions.

These intervals are either nested or disjoint, so those open at any point in the sort order form a stack. The key space
is range-partitioned, and each interval is replicated to every range it overlaps. One shuffle and one sweep per range
then resolve every key, regardless of the size of either table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierbook.operators.joins import union_all

_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 16
_MAX_BOUNDARY_BYTES = 2048


def _sample_range_boundaries(positions: DataFrame) -> list[bytes]:
    """Sample sorted boundaries that split `position` into roughly equal ranges.

    The target number of ranges depends only on the shuffle partition count.
    """
    num_ranges = _RANGES_PER_PARTITION * int(
        positions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_size = num_ranges * _SAMPLES_PER_RANGE
    sample = positions.sample(min(1.0, sample_size / max(positions.count(), 1)), seed=0)
    sampled_rows = sample.select(
        F.substring("position", 1, _MAX_BOUNDARY_BYTES)
    ).collect()
    return sorted([b"", *(bytes(row[0]) for row in sampled_rows)])[::_SAMPLES_PER_RANGE]


def _find_range_index(position: Column, bounds: Sequence[bytes]) -> Column:
    """Count the boundaries at or before `position` using binary search."""
    bounds_array = F.expr(
        "array({})".format(", ".join(f"X'{bound.hex()}'" for bound in bounds))
    )
    steps = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) <= position, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _cumulative_window() -> WindowSpec:
    return (
        Window.partitionBy("range")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _with_depth(events: DataFrame) -> DataFrame:
    return events.withColumn(
        "depth", F.zeroifnull(F.sum("step").over(_cumulative_window())).cast("int")
    )


def with_prefix_stack(
    df: DataFrame, key: Column, salt: Column, prefixes: DataFrame
) -> DataFrame:
    """Add a `stack` column to `df` with the `value` of each `prefix` that `key` starts with, shortest prefix first.

    Prefixes must be unique. Keys, salts and prefixes must be non-null, and `salt` must distinguish rows that share a
    key. Both inputs are read more than once, so they should be materialized.
    """
    salted_key = F.concat(
        key.cast("binary"), F.lit(b"\xfe"), salt.cast("string").cast("binary")
    )
    points = df.select(salted_key.alias("position"), F.struct("*").alias("row"))
    intervals = prefixes.select(
        F.col("prefix").cast("binary").alias("position"), "value"
    )
    bounds = _sample_range_boundaries(
        points.select("position").union(intervals.select("position"))
    )

    start = F.col("position")
    stop = F.concat("position", F.lit(b"\xff"))
    push = F.struct(start.alias("position"), F.lit(1).alias("step"))
    pop = F.struct(stop.alias("position"), F.lit(-1).alias("step"))
    replicated = intervals.withColumn(
        "range",
        F.explode(
            F.sequence(
                _find_range_index(start, bounds), _find_range_index(stop, bounds)
            )
        ),
    )
    stack_events = replicated.select("range", "value", F.inline(F.array(push, pop)))
    max_depth = _with_depth(stack_events).agg(F.max("depth")).first()[0] or 1

    # The depth is the stack pointer: a push overwrites the slot at the new depth, and a pop only decrements it.
    slots = [
        F.last(
            F.when((F.col("step") == 1) & (F.col("depth") == depth), F.col("value")),
            True,
        ).over(_cumulative_window())
        for depth in range(1, max_depth + 1)
    ]
    events = _with_depth(
        union_all(
            [points.withColumn("range", _find_range_index(start, bounds)), stack_events]
        )
    )
    events_with_stack = events.withColumn(
        "stack", F.slice(F.array(*slots), 1, F.col("depth"))
    )
    return events_with_stack.filter(F.isnull("step")).select("row.*", "stack")
