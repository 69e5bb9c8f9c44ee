"""An incremental index of line hashes, stored as sorted runs with levelled compaction, as in an LSM tree.

A run is a Parquet table of `(line_hash, n_docs, owner)`, bucketed and sorted by hash, so a new batch can be joined
to it without shuffling the run. Each batch adds a run to level 0. When full, level 0 is compacted into the single run
of level 1, level 1 into that of level 2, and so on, which keeps the number of runs logarithmic.

A run's folder name encodes its batch range, and the run is only visible once Spark writes its `_SUCCESS` marker.
Failed writes therefore have no effect, and a compacted run supersedes its inputs without deleting them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierbook.sources.folders import exists, list_entry_names

_SCHEMA = "line_hash binary, n_docs bigint, owner bigint"
_RUN_NAME_PATTERN = re.compile(r"level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-\w+")


@dataclass(frozen=True)
class IndexRun:
    path: str
    level: int
    first_batch: int
    last_batch: int
    buckets: int

    @property
    def batches(self) -> int:
        return self.last_batch - self.first_batch + 1


@dataclass(frozen=True)
class LineIndex:
    """A single-writer line index in a shared `folder`. Capacity grows by a factor of `fanout` per level."""

    spark: SparkSession
    folder: str
    fanout: int = 3

    def __post_init__(self) -> None:
        if self.fanout < 2:
            raise ValueError("fanout must be at least 2")

    def runs(self) -> list[IndexRun]:
        """Return the committed runs that have not been superseded by compaction, oldest first."""
        committed_runs = [
            IndexRun(f"{self.folder}/{name}", *map(int, match.groups()))
            for name in list_entry_names(self.spark, self.folder)
            if (match := _RUN_NAME_PATTERN.fullmatch(name))
            and exists(self.spark, f"{self.folder}/{name}/_SUCCESS")
        ]
        active_runs: list[IndexRun] = []
        for run in sorted(
            committed_runs, key=lambda run: (run.first_batch, -run.last_batch)
        ):
            if not active_runs or run.last_batch > active_runs[-1].last_batch:
                active_runs.append(run)
        return active_runs

    def add(self, batch_no: int, lines: DataFrame) -> None:
        """Index the `(doc_id, line_hash)` rows of new documents. Batch numbers must increase; replays are ignored.

        For each hash not yet in the index, `owner` is the largest `doc_id` in the batch that contains it.
        Rows with a null id are skipped.
        """
        runs = self.runs()
        if runs and batch_no <= runs[-1].last_batch:
            return
        num_buckets = (
            runs[0].buckets
            if runs
            else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        by_hash = lines.filter(F.isnotnull("doc_id")).groupBy("line_hash")
        new_owners = by_hash.agg(
            F.max("doc_id").cast("long").alias("owner")
        ).repartition(num_buckets, "line_hash")
        for run in runs:
            new_owners = new_owners.join(
                self._read(run).hint("merge"), "line_hash", "left_anti"
            )
        doc_counts = by_hash.agg(F.count_distinct("doc_id").alias("n_docs"))
        self._write(
            doc_counts.join(new_owners.hint("merge"), "line_hash", "left"),
            0,
            batch_no,
            batch_no,
            num_buckets,
        )
        self._compact()

    def totals(self) -> DataFrame:
        """Return each `line_hash` with its document count across all batches (`n_docs`) and its `owner`."""
        runs = self.runs()
        return self._merged(runs) if runs else self.spark.createDataFrame([], _SCHEMA)

    def _compact(self) -> None:
        runs = self.runs()
        if sum(run.level == 0 for run in runs) < self.fanout:
            return
        level = 1
        while sum(run.batches for run in runs if run.level <= level) >= self.fanout ** (
            level + 1
        ):
            level += 1
        to_merge = [run for run in runs if run.level <= level]
        self._write(
            self._merged(to_merge),
            level,
            to_merge[0].first_batch,
            to_merge[-1].last_batch,
            to_merge[0].buckets,
        )

    def _merged(self, runs: Sequence[IndexRun]) -> DataFrame:
        """Merge runs from newest to oldest, so that only the smaller side of each join is ever shuffled.

        A union followed by `groupBy` would give wrong results: Spark 4.1 removes the shuffle because the inputs are
        bucketed, then scans them without bucketing.
        """
        merged = self._read(runs[-1])
        for run in reversed(runs[:-1]):
            older = self._read(run).toDF("line_hash", "older_docs", "older_owner")
            merged = merged.join(older.hint("merge"), "line_hash", "full").select(
                "line_hash",
                (F.zeroifnull("n_docs") + F.zeroifnull("older_docs")).alias("n_docs"),
                F.coalesce("older_owner", "owner").alias("owner"),
            )
        return merged

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark only supports bucketing for catalog tables, so runs are temporarily registered as external tables.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write(
        self,
        entries: DataFrame,
        level: int,
        first_batch: int,
        last_batch: int,
        num_buckets: int,
    ) -> None:
        path = f"{self.folder}/level{level}-batches{first_batch}to{last_batch}-buckets{num_buckets}-{uuid.uuid4().hex}"
        writer = (
            entries.repartition(num_buckets, "line_hash")
            .write.bucketBy(num_buckets, "line_hash")
            .sortBy("line_hash")
        )
        with self._table_name() as name:
            writer.saveAsTable(name, format="parquet", path=path)

    def _read(self, run: IndexRun) -> DataFrame:
        location = run.path.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({_SCHEMA}) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)
