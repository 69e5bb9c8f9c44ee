"""Queries that decode and clean uploaded statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierbook.functions.periods import date_to_period
from tierbook.operators.joins import union_all
from tierbook.sources.files import decode_workbooks
from tierbook.sources.inputs import Inputs
from tierbook.sources.pdf_tables import decode_pdf_tables
from tierbook.sources.warehouse import Warehouse
from tierbook.statements.batch import LINE_COLUMNS, LINE_KEY, StatementBatch, row_hash
from tierbook.statements.corrections import filter_corrected_lines, merge_edits
from tierbook.statements.formats import paged


def _load(
    layout: str, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Load the records of one layout and write rejected uploads to `refused_<layout>_uploads`."""
    batch = StatementBatch(Inputs(spark, data_dir), [layout])
    Warehouse(spark, output_dir).publish(f"refused_{layout}_uploads", batch.refusals())
    return batch.records(layout)


def load_grouped(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load invoice lines grouped by customer, dropping subtotals and forward-filling repeated values."""
    return _load("grouped", spark, data_dir, output_dir)


def load_remittance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load paid documents, attributing each to the rep who owned its ZIP code and customer on the payment date."""
    return _load("remittance", spark, data_dir, output_dir)


def load_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records from paged PDF reports, with revenue month, rep code, state and ZIP code."""
    return StatementBatch(Inputs(spark, data_dir), ["paged"]).records("paged")


def load_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load pivot-table exports in the paged report's record format, dated by the month selected at upload."""
    return _load("pivot", spark, data_dir, output_dir)


def load_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ledger lines that represent sales, with their product line and margin."""
    return _load("ledger", spark, data_dir, output_dir)


def load_project(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load project billings with their listed reps, rejecting any file that contains an invalid date."""
    return _load("project", spark, data_dir, output_dir)


def load_shipment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load shipment lines, attributing each to the rep who owns its customer ID."""
    return _load("shipment", spark, data_dir, output_dir)


def load_payment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load one record per payment with its client and invoice, attributed to the client's rep on that date."""
    return _load("payment", spark, data_dir, output_dir)


def load_direct(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load order-system lines, preserving raw IDs and normalising percentages to a common scale."""
    return _load("direct", spark, data_dir, output_dir)


def load_tracing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load distributor tracings with cleaned IDs and the implied commission rate."""
    return _load("tracing", spark, data_dir, output_dir)


def map_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the cleaned lines of all layouts to a common schema."""
    return StatementBatch(Inputs(spark, data_dir)).lines().select(*LINE_COLUMNS)


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual updates, inserts and deletes to the cleaned lines of all layouts."""
    inputs = Inputs(spark, data_dir)
    batch = StatementBatch(inputs)
    merged = merge_edits(batch.lines(), batch.sheets.uploads, inputs["row_edits"])
    return filter_corrected_lines(merged).select(*LINE_COLUMNS, "correction")


def statement_row_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a row hash for each cleaned line from the columns that identify a sale in its format."""
    lines = StatementBatch(Inputs(spark, data_dir)).lines(detailed=True)
    return lines.select(*LINE_KEY, row_hash().alias("row_hash"))


def scan_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read each workbook's first sheet as rows of text. Unreadable files are listed in `unreadable_workbooks`."""
    decoded = decode_workbooks(Inputs(spark, data_dir)["workbook_files"], "workbook_id")
    Warehouse(spark, output_dir).publish("unreadable_workbooks", decoded.unreadable)
    return decoded.rows


def extract_pdf_grids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each PDF statement's text lines as rows of cells. Read failures are listed in `unreadable_pdfs`."""
    decoded = decode_pdf_tables(
        Inputs(spark, data_dir)["pdf_files"], "pdf_id", len(paged.LAYOUT.columns)
    )
    Warehouse(spark, output_dir).publish("unreadable_pdfs", decoded.unreadable)
    return decoded.rows


def ingest_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw xlsx statements as cleaned, attributed lines, partitioned by source and revenue month.

    Workbooks that are unreadable, lack headers or fail format validation are listed in `workbook_quarantine`.
    Re-ingesting a workbook replaces its previously stored lines.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    files = inputs["workbook_files"].withColumnRenamed("workbook_id", "upload_id")
    decoded = decode_workbooks(files, "upload_id")
    batch = StatementBatch(
        inputs.using(uploads=files.drop("content"), statement_rows=decoded.rows)
    )

    unreadable = decoded.unreadable.selectExpr(
        "upload_id", "'unreadable' AS reason", "reason AS detail"
    )
    rejected = union_all([batch.refusals(), unreadable])
    warehouse.publish(
        "workbook_quarantine", rejected.withColumnRenamed("upload_id", "workbook_id")
    )

    lines = (
        batch.lines()
        .select(*LINE_COLUMNS)
        .withColumnRenamed("upload_id", "workbook_id")
    )
    partition_columns = ["source", "rev_period"]
    partitioned_lines = lines.withColumn("rev_period", date_to_period("rev_date")).hint(
        "rebalance", *partition_columns
    )
    table = warehouse.table(
        "workbook_lines",
        partitioned_lines.schema,
        key=[*partition_columns, "workbook_id"],
        partition_by=partition_columns,
    )
    if table.exists():
        incoming_ids = files.selectExpr("upload_id AS workbook_id")
        stored_keys = table.read().select(*table.key).distinct()
        table.replace(
            partitioned_lines,
            cleared=stored_keys.join(incoming_ids, "workbook_id", "left_semi"),
        )
    else:
        table.store(partitioned_lines)
    return table.read().select(*lines.columns)
