"""Distribute this library to executors, whose Python workers run parts of the corpus operators."""

from __future__ import annotations

import contextvars
import io
import uuid
import zipfile
from contextlib import closing
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from tierbook.operators.staging import scratch_folder
from tierbook.sources.folders import hadoop_path


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip the library and add it to the executors' Python path. If loaded from an archive, they already have it."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    # Replacement executors also fetch the archive, so it must outlive any scratch scope.
    folder = contextvars.Context().run(scratch_folder, spark, "library")
    archive_uri = f"{folder}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    file_system, path = hadoop_path(spark, archive_uri)
    with closing(file_system.create(path, False)) as stream:
        stream.write(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_uri)
