"""Base class for streaming jobs, providing a file stream source, checkpointing in the warehouse and backfills."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tierbook.operators.staging import scratch_folder
from tierbook.session import changed_settings
from tierbook.sources.folders import hadoop_path, list_entry_names
from tierbook.sources.inputs import SCHEMAS, Inputs
from tierbook.sources.warehouse import Warehouse

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class StreamingJob(ABC):
    """A job that reads the input table `source` as a stream and all other `inputs` as static tables.

    Data derived from static tables is computed once, at construction, so picking up changes requires a restart.
    """

    name: str
    source: str

    def __init__(self, inputs: Inputs, warehouse: Warehouse):
        self.spark = inputs.spark
        self.inputs = inputs
        self.warehouse = warehouse

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to `stream` and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(
        self,
        input_dir: str,
        max_files_per_trigger: int | None = None,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Process the Parquet files under `input_dir`, resuming from the job's checkpoint if one exists.

        With a `trigger_interval` such as "1 minute", the query polls for new files at that interval. By default
        it processes the available files and stops.
        """
        reader = self.spark.readStream.schema(SCHEMAS[self.source]).option(
            "recursiveFileLookup", True
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = self.writer(reader.parquet(input_dir))
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", self.warehouse.path(f"checkpoints/{self.name}")
        ).start()

    def backfill(self) -> DataFrame:
        """Run the job over the entire input table in a new warehouse and return the result.

        The table is hash-partitioned into three chunks, regardless of event time. The job processes the first two
        as one micro-batch each, stops, and restarts from its checkpoint to process the third.
        """
        scratch_dir = scratch_folder(self.spark, f"{self.name}-backfill")
        source_df = self.inputs[self.source]
        chunk_column = F.pmod(F.xxhash64(source_df.columns[0]), F.lit(3))
        source_df.withColumn("delivery", chunk_column).write.partitionBy(
            "delivery"
        ).parquet(f"{scratch_dir}/waiting")
        for chunk_ids in ([0, 1], [2]):
            num_files = sum(
                self._deliver(scratch_dir, chunk_id) for chunk_id in chunk_ids
            )
            with changed_settings(
                self.spark,
                {_SHUFFLE_PARTITIONS_KEY: str(self._partitions_for(num_files))},
            ):
                query = self.start(
                    f"{scratch_dir}/inbox", math.ceil(num_files / len(chunk_ids))
                )
            query.awaitTermination()
        return self.result()

    def _partitions_for(self, num_files: int) -> int:
        """Return the session's shuffle partition count, capped for small inputs as each partition has a state store."""
        return min(
            int(self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
            max(num_files, self.spark.sparkContext.defaultParallelism),
        )

    def _deliver(self, scratch_dir: str, chunk_id: int) -> int:
        """Move one chunk into the stream's input directory and return its file count."""
        source_path = f"{scratch_dir}/waiting/delivery={chunk_id}"
        files = list_entry_names(self.spark, source_path)
        file_system, target_path = hadoop_path(
            self.spark, f"{scratch_dir}/inbox/delivery-{chunk_id}"
        )
        file_system.mkdirs(target_path.getParent())
        if files and not file_system.rename(
            hadoop_path(self.spark, source_path)[1], target_path
        ):
            raise OSError(f"Could not deliver {source_path}")
        return len(files)
