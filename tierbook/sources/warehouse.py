"""The warehouse directory where jobs store their tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierbook.operators.staging import scratch_folder
from tierbook.sources.tables import Table, table_exists


class Warehouse:
    """Named tables stored under `folder`, which defaults to a temporary folder scoped to the application.

    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or scratch_folder(spark, "warehouse")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> Table:
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return Table(
            self.spark, self.path(name), parsed_schema, tuple(key), tuple(partition_by)
        )

    def has(self, name: str) -> bool:
        return table_exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of an existing table."""
        return Table.at(self.spark, self.path(name)).read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the rows read back from storage."""
        table = self.table(name, df.schema)
        table.store(df)
        return table.read()
