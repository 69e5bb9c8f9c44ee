"""Folder and small-file helpers that use the Hadoop FileSystem API to support any storage Spark can read."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder doesn't exist."""
    file_system, path = hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    file_system, path = hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()
