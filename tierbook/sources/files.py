"""Parallel decoding of binary files. Corrupt files are reported without failing the job."""

from __future__ import annotations

import itertools
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierbook.operators.staging import materialize
from tierbook.sources import xlsx

_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class DecodeResult:
    """The successfully decoded `rows`, and the `unreadable` files with their failure `reason`."""

    rows: DataFrame
    unreadable: DataFrame


def read_folder(
    spark: SparkSession, folder: str, pattern: str, *, recursive: bool = True
) -> DataFrame:
    """Read the `path` and `content` of the files under `folder` whose names match a glob such as `*.xlsx`."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=recursive
    )
    return reader.load(folder).select("path", "content")


def _repartition_for_decoding(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition if there are fewer partitions than cores, since decoding costs far more than reading."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.repartition(parallelism, *keys)
        if files.rdd.getNumPartitions() < parallelism
        else files
    )


def decode_files(
    files: DataFrame,
    keys: Sequence[str],
    decoder: Callable[[bytes], Iterable[tuple]],
    schema_ddl: str,
) -> DecodeResult:
    """Decode each file's `content` into rows with the file's `keys` and the `schema_ddl` columns that `decoder` yields.

    Decoding is all-or-nothing per file, so rows are buffered as Arrow batches until the file is fully decoded.
    The result is materialized in a staging table so that each file is decoded only once.
    """
    decoded_fields = list(StructType.fromDDL(schema_ddl))
    schema = StructType([files.schema[key] for key in keys] + decoded_fields).add(
        "reason", "string"
    )
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*rows)], schema=arrow_schema
        )

    def decode_file(key: list, content: bytes | None) -> list[pa.RecordBatch]:
        reason = "no content"
        if content:
            try:
                rows = ((*key, *row, None) for row in decoder(content))
                return [
                    to_record_batch(chunk)
                    for chunk in iter(
                        lambda: list(itertools.islice(rows, _BATCH_ROWS)), []
                    )
                ]
            except MemoryError:
                raise
            except Exception as error:
                reason = f"{type(error).__name__}: {error}"
        return [to_record_batch([(*key, *[None] * len(decoded_fields), reason)])]

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(*batch.columns):
                *key, content = [value.as_py() for value in values]
                yield from decode_file(key, content)

    # Pickle the decoder's module by value so that executors don't need this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[decoder.__module__])
    decoded = materialize(
        _repartition_for_decoding(files.select(*keys, "content"), keys).mapInArrow(
            decode_partition, schema
        ),
        "decoded",
    )
    return DecodeResult(
        rows=decoded.where(F.isnull("reason")).drop("reason"),
        unreadable=decoded.where(F.isnotnull("reason")).select(*keys, "reason"),
    )


def decode_workbooks(files: DataFrame, id_column: str) -> DecodeResult:
    """Decode the first worksheet of each xlsx `content` into rows of `(id_column, row_no, cells)`.

    `files` may be a table, or `read_folder(spark, folder, "*.xlsx")` with `path` as the ID column. Strings are not
    trimmed, numbers and formula results are returned as stored, and dates are formatted as `yyyy-MM-dd`.
    """
    return decode_files(
        files, [id_column], xlsx.read_first_tab, "row_no bigint, cells array<string>"
    )
