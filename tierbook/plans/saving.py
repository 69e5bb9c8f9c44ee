"""Queries that save statements and build the fact table. Each reads back and returns the data it wrote."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierbook.commission.pricing import get_effective_rates
from tierbook.commission.tiers import join_threshold_crossings
from tierbook.functions import ColumnOrName
from tierbook.functions.money import as_total
from tierbook.jobs.files import (
    FileIngestJob,
    read_files_from_folder,
    read_files_from_tables,
)
from tierbook.jobs.ingest import IngestJob, OverwriteProtection, run_commission_close
from tierbook.jobs.sales_book import SalesStore
from tierbook.operators.staging import run_concurrently, materialize, scratch_scope
from tierbook.portfolio import rates
from tierbook.reports.history import format_source_fields
from tierbook.sources.inputs import Inputs
from tierbook.sources.warehouse import Warehouse
from tierbook.statements.batch import LINE_VALUE_COLUMNS, StatementBatch
from tierbook.statements.sheets import Sheets
from tierbook.statements.validation import ACCEPTED

_AMOUNT_COLUMNS = ("sales_amount", "revenue_amount")
_PRICE_COLUMNS = ("tier1_amount", "tier2_diff")

_FIRST_RUN_CUTOFF = datetime.datetime(2026, 5, 1, tzinfo=datetime.timezone.utc)


def _select_with_origin_keys(lines: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select the origin keys and office, followed by `columns`.

    Opening lines (the initial load) are keyed by `line_id`, and uploaded lines by `upload_id` and `row_no`.
    """
    opening_line_id = F.when(F.isnull("upload_id"), F.col("line_id")).alias("line_id")
    return lines.select(opening_line_id, "upload_id", "row_no", "office_id", *columns)


def ingest_statements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retry_refused: bool = False,
) -> DataFrame:
    """Run the full ingest job and return all priced facts with their tier-2 dates.

    Uploads saved or rejected by an earlier run are skipped. Set `retry_refused` to revalidate the rejected ones.
    """
    warehouse = Warehouse(spark, output_dir)
    job = IngestJob(Inputs(spark, data_dir), warehouse)
    job.run(retry_refused=retry_refused)
    facts = join_threshold_crossings(
        job.book.facts.read(), warehouse.read("threshold_notices")
    )
    return _select_with_origin_keys(
        facts,
        "source",
        "comm_period",
        "rev_date",
        "sales_rep",
        "product_line",
        *_AMOUNT_COLUMNS,
        *_PRICE_COLUMNS,
        "tier2_period",
    )


def pay_statement_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Ingest raw xlsx and PDF statements, publish payouts and return the outcome for each file.

    Files are read from the input tables or, if `files_dir` is set, from the list in its `manifest.csv`.
    """
    inputs = Inputs(spark, data_dir)
    files = (
        read_files_from_folder(spark, files_dir)
        if files_dir
        else read_files_from_tables(inputs)
    )
    job = FileIngestJob(files, inputs, Warehouse(spark, output_dir))
    job.run()
    job.publish_payouts()
    return job.account()


def source_master_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the pending statements and return every master line with its source-specific columns as `name=value`.

    Use `reports.history.get_source_history` to get one source's lines with those columns typed and filterable.
    """
    job = IngestJob(Inputs(spark, data_dir), Warehouse(spark, output_dir))
    job.save_statements()
    return _select_with_origin_keys(
        job.book.master.read(),
        "source",
        "comm_period",
        *LINE_VALUE_COLUMNS,
        format_source_fields().alias("own_fields"),
    )


def resume_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run_until: datetime.datetime = _FIRST_RUN_CUTOFF,
) -> DataFrame:
    """Simulate a failure after the master write, restart the ingest job and return the outcome for each upload.

    The first run receives the uploads made before `first_run_until`. The second receives all uploads and
    recovers using only the state persisted by the first.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    first_run_uploads = inputs["uploads"].filter(F.col("uploaded_at") < first_run_until)
    IngestJob(
        inputs.using(uploads=first_run_uploads),
        warehouse,
        OverwriteProtection.OPENING_LINES,
    ).save_statements()

    job = IngestJob(inputs, warehouse, OverwriteProtection.OPENING_LINES)
    job.save_statements()
    job.refresh_facts()

    facts = job.book.facts.read()
    upload_totals = facts.groupBy("upload_id").agg(
        F.count("*").alias("facts"), F.sum("tier1_amount").alias("tier1")
    )
    return (
        job.journal.read()
        .join(upload_totals, "upload_id", "left")
        .select(
            "upload_id",
            "run_no",
            "status",
            F.when(F.col("status") == ACCEPTED, F.col("line_count"))
            .otherwise(0)
            .alias("saved_lines"),
            F.zeroifnull("facts").alias("live_facts"),
            as_total("tier1").alias("live_tier1"),
        )
    )


def close_commission_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the pending statements, write the new commission report, and return the adjustments owed."""
    return run_commission_close(Inputs(spark, data_dir), Warehouse(spark, output_dir))


def _save_source(
    source: str, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Save one source's statements as loaded and return its master table.

    Corrections and validation are skipped, so these tables are kept separate from those of the ingest job.
    """
    inputs = Inputs(spark, data_dir)
    stored_lines = inputs["master_lines"].filter(F.col("source") == source)
    store = SalesStore(Warehouse(spark, output_dir), stored_lines, prefix=f"{source}_")
    with scratch_scope(spark):
        incoming_lines = StatementBatch(inputs, [source]).lines(detailed=True)
        *_, lines = run_concurrently(
            spark,
            store.open_master,
            store.open_log,
            lambda: materialize(incoming_lines, "lines"),
        )
        store.save(lines.withColumn("source", F.lit(source)))
    return store.master.read()


def replace_revenue_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite shipment lines for each statement's office and revenue months, and return the master table."""
    lines = _save_source("shipment", spark, data_dir, output_dir)
    return _select_with_origin_keys(
        lines, "comm_period", "rev_date", "sales_rep", *_AMOUNT_COLUMNS
    )


def replace_ledger_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ledger lines for each export's product lines and months, and return the master table."""
    lines = _save_source("ledger", spark, data_dir, output_dir)
    return _select_with_origin_keys(
        lines, "comm_period", "rev_date", "sales_rep", "product_line", *_AMOUNT_COLUMNS
    )


def harmonise_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the unified fact table for all sources, pricing each stored line at both tiers."""
    inputs = Inputs(spark, data_dir)
    store = SalesStore(Warehouse(spark, output_dir), inputs["master_lines"])
    store.refresh_facts(get_effective_rates(inputs["rep_rates"]))
    period_columns = (
        "comm_period",
        "comm_year",
        "comm_month",
        "rev_date",
        "rev_year",
        "rev_month",
    )
    return store.facts.read().select(
        "line_id",
        "data_source",
        *period_columns,
        "sales_rep",
        "product_line",
        *_AMOUNT_COLUMNS,
        *_PRICE_COLUMNS,
    )


def refresh_source_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = "ledger",
) -> DataFrame:
    """Reprice one source at the uploaded rates and return the fact table. Other sources are unchanged."""
    inputs = Inputs(spark, data_dir)
    store = SalesStore(Warehouse(spark, output_dir), inputs["master_lines"])
    if not store.facts.exists():
        store.refresh_facts(get_effective_rates(inputs["rep_rates"]))
    with scratch_scope(spark):
        store.refresh_facts(
            rates.preview_effective_rates(
                Sheets(inputs, rates.SHEET), inputs["rep_rates"]
            ),
            [source],
        )
    return store.facts.read().select(
        "line_id",
        "data_source",
        "comm_year",
        "sales_rep",
        "revenue_amount",
        *_PRICE_COLUMNS,
    )
