"""Ingest raw xlsx and PDF files into saved lines and payouts, with a per-file audit report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierbook.commission.tiers import compute_line_payouts
from tierbook.functions.money import as_total
from tierbook.jobs.ingest import IngestJob, OverwriteProtection
from tierbook.operators.joins import lookup_join, union_all
from tierbook.operators.ordered import number_rows
from tierbook.operators.staging import run_concurrently
from tierbook.sources.files import decode_workbooks, read_folder
from tierbook.sources.inputs import SCHEMAS, UPLOAD_METADATA_SCHEMA, Inputs
from tierbook.sources.pdf_tables import decode_pdf_tables
from tierbook.sources.warehouse import Warehouse
from tierbook.statements.batch import LINE_COLUMNS
from tierbook.statements.formats import paged
from tierbook.statements.validation import ACCEPTED, ValidationResult

XLSX, PDF = "xlsx", "pdf"

# Upload ids for files start at this offset to avoid collisions with ids in the `uploads` table.
FIRST_FILE_UPLOAD_ID = 1 << 34

_FILE_KEY = ["file_kind", "file_id"]

# Required to locate, parse and order a listed file, and to check it against its office's existing months.
_REQUIRED_MANIFEST_COLUMNS = (
    "file_id",
    "file_name",
    "layout",
    "office_id",
    "uploaded_at",
)


def read_files_from_tables(inputs: Inputs) -> DataFrame:
    """Return the union of `workbook_files` and `pdf_files`, keyed by `file_kind` and `file_id`."""
    tables = {XLSX: inputs["workbook_files"], PDF: inputs["pdf_files"]}
    return union_all(
        files.withColumnRenamed(files.columns[0], "file_id").withColumn(
            "file_kind", F.lit(kind)
        )
        for kind, files in tables.items()
    )


def _validate_manifest(manifest: DataFrame) -> None:
    error_conditions = {
        f"no {name}": F.bool_or(F.isnull(name)) for name in _REQUIRED_MANIFEST_COLUMNS
    }
    error_conditions["more than one entry"] = F.count("*") > 1
    errors = F.concat_ws(
        ", ",
        *[
            F.when(condition, message)
            for message, condition in error_conditions.items()
        ],
    ).alias("faults")
    if (
        invalid_entry := manifest.groupBy(*_FILE_KEY)
        .agg(errors)
        .filter("faults != ''")
        .orderBy(*_FILE_KEY)
        .first()
    ):
        raise ValueError(
            f"The manifest has {invalid_entry.faults} for {invalid_entry.file_kind} file {invalid_entry.file_id}"
        )


def read_files_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files that the folder's `manifest.csv` lists by `file_name`; a missing one has no content.

    The manifest has a header and the columns of `uploads`, with `file_id` in place of `upload_id`. It is written by
    hand, so a blank `confirmed` means no, and a repeated id or a blank in a required column is a `ValueError`.
    """
    reader = spark.read.schema(f"file_id bigint, {UPLOAD_METADATA_SCHEMA}")
    manifest = reader.csv(
        f"{folder}/manifest.csv",
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
    )
    contents = read_folder(spark, folder, "*", recursive=False)
    contents_by_name = contents.select(
        F.substring_index("path", "/", -1).alias("file_name"), "content"
    )
    kind = F.when(F.lower("file_name").endswith(".pdf"), PDF).otherwise(XLSX)
    manifest = manifest.withColumn("file_kind", kind).fillna({"confirmed": False})
    _validate_manifest(manifest)
    return manifest.join(contents_by_name, "file_name", "left")


class FileIngestJob(IngestJob):
    """Ingest statement `files` into a warehouse, ordered by upload time, kind and id.

    A file requires confirmation if its months already contain lines when it is processed, including lines from an
    earlier file. The result is therefore the same whether the files arrive in one run or several. Files that a
    previous run has finished processing are not decoded again.

    Attributes:
        register: Table mapping each file to its assigned upload id.
    """

    def __init__(self, files: DataFrame, inputs: Inputs, warehouse: Warehouse):
        self.register = warehouse.table(
            "file_register",
            "file_kind string, file_id bigint, upload_id bigint",
            _FILE_KEY,
        )
        self._files = files
        super().__init__(inputs, warehouse, OverwriteProtection.EARLIER_UPLOADS)

    def account(self) -> DataFrame:
        """Report each file's status, line count, sales, lines it removed, and its remaining lines and their payout."""
        facts = self.book.facts.read()
        line_payouts = compute_line_payouts(facts, self._inputs["tier_thresholds"])
        metrics = [
            self.book.save_log.read().select("upload_id", "lines_removed"),
            facts.select("upload_id", F.lit(1).alias("live")),
            line_payouts.select("upload_id", "earned"),
        ]
        file_metrics = union_all(metrics).filter(
            F.col("upload_id") >= FIRST_FILE_UPLOAD_ID
        )
        totals = file_metrics.groupBy("upload_id").agg(
            *[F.sum(name).alias(name) for name in ("lines_removed", "live", "earned")]
        )
        entries = self.register.read().join(self.journal.read(), "upload_id")
        return entries.join(totals, "upload_id", "left").select(
            *_FILE_KEY,
            "status",
            "line_count",
            "sales",
            F.zeroifnull("lines_removed").alias("removed_lines"),
            F.zeroifnull("live").alias("live_lines"),
            as_total("earned").alias("payout"),
        )

    def _statements(self) -> DataFrame:
        registered = self.register.read()
        new_files = self._files.select(*_FILE_KEY, "uploaded_at").join(
            registered, _FILE_KEY, "left_anti"
        )
        last_id = (
            registered.agg(F.max("upload_id")).first()[0] or FIRST_FILE_UPLOAD_ID - 1
        )
        numbered = number_rows(new_files, [], ["uploaded_at", *_FILE_KEY])
        self.register.replace(
            numbered.withColumn("upload_id", F.col("position") + last_id)
        )
        return self._files.join(self.register.read(), _FILE_KEY)

    def _batch(
        self, pending: DataFrame, min_upload_id: int, max_upload_id: int
    ) -> tuple[Inputs, DataFrame]:
        def filter_by_kind(kind: str) -> DataFrame:
            return pending.filter(F.col("file_kind") == kind)

        decoded = run_concurrently(
            self._spark,
            lambda: decode_workbooks(filter_by_kind(XLSX), "upload_id"),
            lambda: decode_pdf_tables(
                filter_by_kind(PDF), "upload_id", len(paged.LAYOUT.columns)
            ),
        )
        rows = union_all(result.rows for result in decoded)
        decode_failures = (
            pending.select("upload_id")
            .join(rows.select("upload_id").distinct(), "upload_id", "left_anti")
            .join(
                union_all(result.unreadable for result in decoded), "upload_id", "left"
            )
            .selectExpr("upload_id", "'no_rows' AS reason", "reason AS detail")
        )
        empty_edits = self._spark.createDataFrame([], SCHEMAS["row_edits"]).limit(0)
        return (
            self._inputs.using(
                uploads=pending.drop("content"),
                statement_rows=rows,
                row_edits=empty_edits,
            ),
            decode_failures,
        )

    def _quarantine(self, validation: ValidationResult) -> None:
        """Also quarantine the cleaned lines of rejected files for manual correction, as no table stores their cells."""
        super()._quarantine(validation)
        rejected = validation.verdicts.filter(F.col("status") != ACCEPTED).select(
            "upload_id", "status"
        )
        lines = lookup_join(
            validation.lines.select(*LINE_COLUMNS), rejected, "upload_id", "inner"
        )
        table = self._warehouse.table(
            "quarantined_lines", lines.schema, key=["upload_id"]
        )
        table.replace(lines, cleared=validation.verdicts)
