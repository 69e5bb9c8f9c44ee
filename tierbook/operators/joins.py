"""Joins and unions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.operators.sizing import is_within_size_limit
from tierbook.operators.staging import materialize

# Keys above this fraction of the rows are hot, so at most 1 / HOT_KEY_SHARE of them are detected.
HOT_KEY_SHARE = 0.002

# Keys whose join output exceeds this many rows are salted across multiple tasks.
PAIRS_PER_TASK = 1_000_000

# Hot keys of recent query plans. A stale entry can affect performance but never correctness.
_hot_key_cache: dict[tuple[str, int], dict[int, float]] = {}
_HOT_KEY_CACHE_SIZE = 64

_ID_COLUMNS = ("line_id", "upload_id", "row_no")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` with one or a few rows per key.

    Rates, territories and most other lookup tables grow with the business, so no broadcast hint is used.
    Spark broadcasts a side that is under the session's threshold. Otherwise both sides are shuffled, and
    adaptive query execution (AQE) splits skewed partitions across tasks.

    AQE only does so if both sides come directly from a shuffle and no downstream operator relies on the
    join's partitioning. A plain join usually meets neither condition: the table was just aggregated by the
    join key and the next step groups by it again, leaving a hot key in a single task. Null-safe equality
    partitions by derived expressions that no adjacent operator shares, so skew join optimization still applies.

    Null keys never match unless `match_nulls` is set. `where` is an additional join condition.
    """
    aliases = {
        key: f"_looked_up_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    if not match_nulls:
        table = filter_not_null(table, *aliases)
    keys_match = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    joined = rows.join(
        table.withColumnsRenamed(aliases),
        keys_match if where is None else keys_match & where,
        how,
    )
    return joined.drop(*aliases.values())


def _can_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for `table` is within the session's broadcast threshold."""
    return is_within_size_limit(
        table, table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )


def hashed(table: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to `table` to avoid sorting the other side.

    The hash table can't spill, so the hint is only added if the estimated size per shuffle partition is within the
    broadcast threshold. A table small enough to broadcast is returned unchanged.
    """
    conf = table.sparkSession.conf
    threshold = conf.get("spark.sql.autoBroadcastJoinThreshold")
    if _can_broadcast(table) or not is_within_size_limit(
        table, threshold, int(conf.get("spark.sql.shuffle.partitions"))
    ):
        return table
    return table.hint("shuffle_hash")


def _find_hot_keys(keys: DataFrame) -> dict[int, float]:
    """Map each `key` value found in more than `HOT_KEY_SHARE` of the rows to its approximate share."""
    cache_key = keys.sparkSession.sparkContext.applicationId, keys.semanticHash()
    if (shares := _hot_key_cache.get(cache_key)) is None:
        top_keys, rows = keys.selectExpr(
            f"approx_top_k(key, {round(1 / HOT_KEY_SHARE)})", "count(*)"
        ).first()
        shares = {
            key: count / rows
            for key, count in top_keys
            if count > max(1, HOT_KEY_SHARE * rows)
        }
        if len(_hot_key_cache) >= _HOT_KEY_CACHE_SIZE:
            _hot_key_cache.clear()
        _hot_key_cache[cache_key] = shares
    return shares


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] = _ID_COLUMNS,
    **options: bool | Column,
) -> DataFrame:
    """Run a `lookup_join` that salts hot keys instead of relying on AQE, for full tables of lines or sheet rows.

    If `table` is too large to broadcast, one scan of the join keys finds those with more than `HOT_KEY_SHARE` of
    the rows. Their rows are salted by a hash of the available `spread_by` columns, with more salts for more
    frequent keys, and only the matching rows of `table` are replicated. The scan recomputes `rows`, so it should
    be cheap to evaluate.
    """
    if rows.isStreaming or _can_broadcast(table):
        return lookup_join(rows, table, on, how, **options)
    table = hashed(table)
    key_hash = f"xxhash64({', '.join(f'string({key})' for key in on)})"
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = _find_hot_keys(rows.selectExpr(f"{key_hash} AS key"))
    salt_counts = {
        key: min(num_partitions, math.ceil(4 * share * num_partitions))
        for key, share in shares.items()
    }
    when_clauses = " ".join(
        f"WHEN {key} THEN {count}" for key, count in salt_counts.items() if count > 1
    )
    if not when_clauses:
        return lookup_join(rows, table, on, how, **options)
    num_salts_sql = f"CASE {key_hash} {when_clauses} ELSE 1 END"
    hash_cols = [name for name in spread_by if name in rows.columns] or rows.columns
    salted = rows.withColumn("_salt", F.pmod(F.hash(*hash_cols), F.expr(num_salts_sql)))
    replicated = table.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {num_salts_sql} - 1))")
    )
    return lookup_join(salted, replicated, [*on, "_salt"], how, **options).drop("_salt")


def pair_up(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, salting high fan-out keys. Both inputs should be cheap to read twice.

    AQE detects skew by input size, so a key with few input rows but a very large output stays in one task.
    For such keys, the left rows are salted across several tasks and the right rows are replicated to each.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged_keys = union_all(
        [
            left.select(*on, F.lit(1).alias("_left")),
            right.select(*on, F.lit(1).alias("_right")),
        ]
    )
    num_tasks = F.ceil(F.count("_left") / PAIRS_PER_TASK * F.count("_right"))
    salt_counts = tagged_keys.groupBy(*on).agg(
        F.least(num_tasks, F.count("_left"), F.lit(num_partitions)).alias("_salts")
    )
    hot_keys = materialize(salt_counts.filter("_salts > 1"), "hot-pairs")
    if hot_keys.isEmpty():
        return lookup_join(left, right, on, "inner")
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = lookup_join(left, hot_keys, on).withColumn(
        "_salt", F.pmod(F.xxhash64(*left.columns), num_salts)
    )
    replicated = lookup_join(right, hot_keys, on).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted, replicated = (
        side.drop("_salts").repartition(num_partitions, *on, "_salt")
        for side in (salted, replicated)
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"]).drop("_salt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left & right, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left | right, conditions)


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))
