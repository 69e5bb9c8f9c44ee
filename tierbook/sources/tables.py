"""Versioned, append-only Parquet tables with merge-on-read upserts.

Overwriting Parquet in place is not atomic, destroys the data that past payouts were based on, and rewrites a month
for every office to update just one. Instead, each write goes to its own folder, `version=<n>/kind=<full|change>`,
and is committed once Spark writes the `_SUCCESS` marker. Its metadata lists the earlier commits that are still
active for each partition, and reads filter out rows whose key was superseded by a later change.
A job that fails mid-write therefore leaves the table unchanged, and a job can safely read the table it writes to.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierbook.operators.joins import hashed, lookup_join, union_all
from tierbook.sources.folders import (
    create_text_file,
    exists,
    list_entry_names,
    read_text,
)

# Partitions with more commits than this are compacted, so reads don't slow down as the table's history grows.
MAX_WRITES = 16

_METADATA_FILE = "_table.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partition specs, each given as the values of the leading partition columns.
Partitions = Collection[Sequence[object]]

# A manifest that maps each partition folder to the commits containing its current rows.
Writes = dict[str, list[str]]


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    return [
        int(name.removeprefix("version="))
        for name in list_entry_names(spark, path)
        if name.startswith("version=")
    ]


def _get_latest_commit(spark: SparkSession, path: str) -> tuple[str, dict] | None:
    """Return the folder and table metadata of the latest commit, or None if there is none."""
    for version in sorted(_list_versions(spark, path), reverse=True):
        for commit in (
            f"version={version}/kind=full",
            f"version={version}/kind=change",
        ):
            if exists(spark, f"{path}/{commit}/_SUCCESS"):
                return commit, json.loads(
                    read_text(spark, f"{path}/version={version}/{_METADATA_FILE}")
                )
    return None


def _filter_writes_by_partition(
    manifest: Writes, partitions: Partitions | None
) -> Writes:
    if partitions is None:
        return manifest
    prefixes = {
        tuple(_NULL_PARTITION if value in (None, "") else str(value) for value in spec)
        for spec in partitions
    }

    def matches_prefix(folder: str) -> bool:
        values = tuple(
            unquote(part.partition("=")[2]) for part in folder.split("/")[1:]
        )
        return any(values[:length] in prefixes for length in range(len(values) + 1))

    return {
        folder: commits
        for folder, commits in manifest.items()
        if matches_prefix(folder)
    }


def table_exists(spark: SparkSession, path: str) -> bool:
    return _get_latest_commit(spark, path) is not None


@dataclass(frozen=True)
class Table:
    """A versioned table at `path` in which all rows with the same `key` are replaced together.

    The `partition_by` columns must be part of the key. The `optional` columns may be omitted on write.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Table:
        """Load the table at `path`, using the schema and key from its latest commit."""
        if not (latest_commit := _get_latest_commit(spark, path)):
            raise FileNotFoundError(f"No table has been written at {path}")
        metadata = latest_commit[1]
        return cls(
            spark,
            path,
            StructType.fromJson(metadata["schema"]),
            tuple(metadata["key"]),
            tuple(metadata["partition_by"]),
        )

    def store(self, rows: DataFrame, partitions: Partitions | None = None) -> None:
        """Overwrite the table, or only `partitions`, with `rows`. Target partitions with no new rows become empty."""
        manifest = self._writes()
        self._write(
            self._conformed(rows),
            "full",
            manifest,
            superseded=_filter_writes_by_partition(manifest, partitions),
        )

    def replace(self, rows: DataFrame, cleared: DataFrame | None = None) -> None:
        """Upsert `rows` by key, and delete any previously stored rows whose key is in `cleared`."""
        dfs = [self._conformed(rows)]
        if cleared is not None:
            dfs.append(cleared.select(*self.key, F.lit(True).alias("key_only")))
        changes = union_all(dfs)
        # Changes are small relative to the table. Rebalance to avoid a small file per task in every partition.
        changes = (
            changes.hint("rebalance", *self.partition_by)
            if self.partition_by
            else changes
        )
        self._write(changes, "change", self._writes())
        manifest = self._writes()
        if to_compact := {
            folder: commits
            for folder, commits in manifest.items()
            if len(commits) > MAX_WRITES
        }:
            self._write(
                self._conformed(self._current_rows(to_compact)),
                "full",
                manifest,
                superseded=to_compact,
            )

    def exists(self) -> bool:
        return table_exists(self.spark, self.path)

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the current snapshot of the table, or only of `partitions`. Later writes are not visible in it."""
        return self._current_rows(
            _filter_writes_by_partition(self._writes(), partitions)
        )

    def partitions_of(self, rows: DataFrame) -> Partitions:
        """Collect the distinct partition values in `rows`."""
        return rows.select(*self.partition_by).distinct().collect()

    def _current_rows(self, manifest: Writes) -> DataFrame:
        """Merge the commits in `manifest` into the current rows. Single-commit partitions are scanned directly.

        Superseded keys are read only from the later commits, so Spark can tell that this side of the join is small.
        """
        scan_paths, merge_paths, change_paths = [], [], []
        for folder, commits in manifest.items():
            (merge_paths if len(commits) > 1 else scan_paths).extend(
                f"{self.path}/{commit}{folder}" for commit in commits
            )
            change_paths.extend(
                f"{self.path}/{commit}{folder}" for commit in commits[1:]
            )
        dfs = [self._scan(scan_paths).filter("NOT key_only")] if scan_paths else []
        if merge_paths:
            latest_versions = (
                self._scan(change_paths)
                .groupBy(*self.key)
                .agg(F.max("version").alias("replaced_in"))
            )
            is_superseded = F.col("version") < F.col("replaced_in")
            rows = self._scan(merge_paths).filter("NOT key_only")
            dfs.append(
                lookup_join(
                    rows,
                    hashed(latest_versions),
                    self.key,
                    "left_anti",
                    match_nulls=True,
                    where=is_superseded,
                )
            )
        if not dfs:
            null_exprs = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in self.schema
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        return union_all(dfs).select(*self.schema.names)

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = StructType(list(self.schema))
        schema.add("key_only", "boolean").add("version", "integer").add(
            "kind", "string"
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _conformed(self, rows: DataFrame) -> DataFrame:
        fields = [
            field
            for field in self.schema
            if field.name in rows.columns or field.name not in self.optional
        ]
        cast_exprs = [
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in fields
        ]
        return rows.selectExpr(*cast_exprs, "false AS key_only")

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        manifest: Writes,
        superseded: Collection[str] = (),
    ) -> None:
        version_path = f"{self.path}/version={max(_list_versions(self.spark, self.path), default=0) + 1}"
        metadata = {
            "schema": self.schema.jsonValue(),
            "key": self.key,
            "partition_by": self.partition_by,
        }
        metadata["earlier_writes"] = {
            folder: commits
            for folder, commits in manifest.items()
            if folder not in superseded
        }
        create_text_file(
            self.spark, f"{version_path}/{_METADATA_FILE}", json.dumps(metadata)
        )
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.partitionBy(*self.partition_by).parquet(f"{version_path}/kind={kind}")

    def _writes(self) -> Writes:
        """Build the current manifest. Only the latest commit is inspected, regardless of history length."""
        if not (latest_commit := _get_latest_commit(self.spark, self.path)):
            return {}
        commit, metadata = latest_commit
        folders = [""]
        for _ in self.partition_by:
            listings = {
                folder: list_entry_names(self.spark, f"{self.path}/{commit}{folder}")
                for folder in folders
            }
            folders = [
                f"{folder}/{name}"
                for folder, names in listings.items()
                for name in names
                if "=" in name
            ]
        earlier_commits = metadata["earlier_writes"]
        return earlier_commits | {
            folder: [*earlier_commits.get(folder, []), commit] for folder in folders
        }
