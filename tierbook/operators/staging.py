"""Materialization of intermediate results in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import contextvars
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tierbook.sources.folders import hadoop_path

T = TypeVar("T")

_scoped_scratch_paths: contextvars.ContextVar[list[str] | None] = (
    contextvars.ContextVar("scratch", default=None)
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierbook-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared scratch directory, deleted when the enclosing `scratch_scope` or the application exits."""
    scratch_dir = f"{_get_scratch_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    file_system, path = hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    scoped_paths = _scoped_scratch_paths.get()
    if scoped_paths is None:
        file_system.deleteOnExit(path)
    else:
        scoped_paths.append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created in this context so they don't accumulate in long runs."""
    scoped_paths: list[str] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for scratch_dir in scoped_paths:
            file_system, path = hadoop_path(spark, scratch_dir)
            file_system.delete(path, True)


def materialize(
    df: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Eagerly write `df` to a scratch Parquet table and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = f"{scratch_folder(spark, purpose)}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]
