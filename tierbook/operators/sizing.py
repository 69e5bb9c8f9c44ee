"""Table size estimates from Spark's plan statistics, and shuffle partition sizing based on them."""

from __future__ import annotations

import math
import re
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tierbook.session import changed_settings

TASK_BYTES_SETTING = "spark.tierbook.storedBytesPerTask"
DEFAULT_TASK_BYTES = "6m"

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SIZE_PATTERN = r"Statistics\(sizeInBytes=([^,)]+)"


def _parse_bytes(size: str) -> float:
    """Parse a size from a Spark config or plan, such as `-1`, `10m`, `1.5 KiB` or `2.4E+21 B`, into bytes."""
    number, unit = re.fullmatch(
        r"(.*\d)\s*([kmgtpe]?)i?b?", size.strip().lower()
    ).groups()
    return float(number) * 1024 ** " kmgtpe".index(unit or " ")


def _get_plan_with_stats(table: DataFrame) -> str:
    # Dropping a temp view uncaches its plan. The no-op filter keeps Spark from uncaching the caller's DataFrame.
    [(plan,)] = table.sparkSession.sql(
        "EXPLAIN COST TABLE {table}", table=table.filter("true")
    ).collect()
    return plan


def is_within_size_limit(table: DataFrame, limit: str, multiplier: int = 1) -> bool:
    """Return whether Spark's size estimate for `table` is at most `multiplier` times `limit` (e.g. `10m`)."""
    size_match = re.search(_SIZE_PATTERN, _get_plan_with_stats(table))
    return size_match is not None and _parse_bytes(
        size_match[1]
    ) <= multiplier * _parse_bytes(limit)


def estimate_task_count(*tables: DataFrame) -> int | None:
    """Estimate one task per `spark.tierbook.storedBytesPerTask` of the stored data that `tables` read.

    Returns None if the size is unknown or fits in one task, and otherwise at least the default parallelism.
    """
    spark = tables[0].sparkSession
    plans = "\n".join(
        _get_plan_with_stats(table) for table in tables if not table.isStreaming
    )
    unknown_size = _parse_bytes(spark.conf.get("spark.sql.defaultSizeInBytes"))
    stored_bytes = sum(
        size
        for size in map(_parse_bytes, re.findall(rf"Relation.*{_SIZE_PATTERN}", plans))
        if size < unknown_size
    )
    tasks = math.ceil(
        stored_bytes
        / _parse_bytes(spark.conf.get(TASK_BYTES_SETTING, DEFAULT_TASK_BYTES))
    )
    return max(tasks, spark.sparkContext.defaultParallelism) if tasks > 1 else None


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps file splits at `spark.tierbook.storedBytesPerTask` for actions run in it."""
    sizes = spark.conf.get(_SPLIT_SETTING), spark.conf.get(
        TASK_BYTES_SETTING, DEFAULT_TASK_BYTES
    )
    return changed_settings(
        spark, {_SPLIT_SETTING: str(math.ceil(min(map(_parse_bytes, sizes))))}
    )


def spread(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition `rows` by `keys` into `tasks` partitions, or let Spark choose the count if `tasks` is None.

    AQE coalesces partitions by compressed size, but summing and sorting decimals takes about 30 times that in memory.
    A shuffle that feeds several such operations therefore sets an explicit partition count, which AQE preserves.
    """
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)
