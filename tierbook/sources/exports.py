"""CSV exports for end users, written so that text values survive a round trip."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# RFC 4180 quoting. A fixed line separator keeps Spark from rewriting line breaks inside values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files aren't splittable on read, and spreadsheets are limited to about a million rows.
ROWS_PER_FILE = 1_000_000


def _row_number_in_folder(sorted_df: DataFrame, folder_by: str) -> Column:
    """Return the row number within each output folder, using offsets from row counts per range partition and folder.

    A range partition rarely spans more than one folder.
    """
    counts = (
        sorted_df.groupBy("_range", folder_by)
        .agg(F.count("*"), F.min("_sequence"))
        .collect()
    )
    offsets: list[dict[str, int]] = [
        {} for _ in range(max((row[0] for row in counts), default=0) + 1)
    ]
    cumulative_counts: Counter[str] = Counter()
    for partition_id, folder, count, min_sequence in sorted(counts):
        offsets[partition_id][folder] = cumulative_counts[folder] + 1 - min_sequence
        cumulative_counts[folder] += count
    offset_lookup = F.from_json(
        F.lit(json.dumps(offsets)), "array<map<string, bigint>>"
    )
    return F.col("_sequence") + offset_lookup[F.col("_range")][F.col(folder_by)]


def write_csv(
    df: DataFrame, path: str, folder_by: str, order_by: Sequence[Column | str]
) -> StructType:
    """Write CSV to a new folder, partitioned by the non-null string column `folder_by`, and return the output schema.

    Reading a subfolder's files in name order yields rows sorted by `order_by`, which should have no ties. An added
    `position` column numbers the rows in each subfolder. The data is sorted only once: the sorted range partitions
    are persisted, counted, and written in order.
    """
    index_columns = {
        "_range": F.spark_partition_id(),
        "_sequence": F.monotonically_increasing_id(),
    }
    sorted_df = df.repartitionByRange(folder_by, *order_by).sortWithinPartitions(
        folder_by, *order_by
    )
    sorted_df = sorted_df.withColumns(index_columns).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        numbered_df = sorted_df.withColumn(
            "position", _row_number_in_folder(sorted_df, folder_by)
        ).drop(*index_columns)
        writer = numbered_df.sortWithinPartitions(
            folder_by, *order_by
        ).write.partitionBy(folder_by)
        writer.options(
            **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE
        ).csv(path)
        return numbered_df.schema
    finally:
        sorted_df.unpersist()


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`. Empty strings are read as null, and a malformed file fails the job."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path).select(*schema.names)
