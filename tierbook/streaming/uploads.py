"""Streaming jobs that consume uploads and manual edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tierbook.jobs.ingest import IngestJob, OverwriteProtection
from tierbook.sources.inputs import Inputs
from tierbook.sources.warehouse import Warehouse
from tierbook.statements.batch import LINE_KEY
from tierbook.statements.corrections import compact_edits
from tierbook.streaming.base import StreamingJob


class StatementIngestJob(StreamingJob):
    """Validates and saves statements as they arrive, overwriting their months in the master and fact tables.

    A late-arriving upload is applied in upload order and never overwrites a newer one.
    """

    name = "statement_ingest"
    source = "uploads"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        IngestJob(self.inputs, self.warehouse).refresh_facts()
        return stream.writeStream.foreachBatch(self.save_batch)

    def save_batch(self, uploads: DataFrame, batch_id: int) -> None:
        job = IngestJob(
            self.inputs.using(uploads=uploads),
            self.warehouse,
            OverwriteProtection.OPENING_LINES,
        )
        job.save_statements(price=True)

    def result(self) -> DataFrame:
        return IngestJob(self.inputs, self.warehouse).book.facts.read()


class EditStateJob(StreamingJob):
    """Maintains the current correction for every edited line. Duplicate edits are counted only once."""

    name = "corrections"
    source = "row_edits"

    def __init__(self, inputs: Inputs, warehouse: Warehouse):
        super().__init__(inputs, warehouse)
        self.table = warehouse.table(
            self.name, compact_edits(inputs[self.source]).schema, key=LINE_KEY
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            compact_edits(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.save_batch)
        )

    def save_batch(self, corrections: DataFrame, batch_id: int) -> None:
        self.table.replace(corrections)

    def result(self) -> DataFrame:
        return self.table.read()
