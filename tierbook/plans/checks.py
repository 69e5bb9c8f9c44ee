"""Queries that validate pending statements before they are saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierbook.analytics.audits import fuzzy_match_reps
from tierbook.portfolio import objectives, rates, services, territories
from tierbook.sources.inputs import Inputs
from tierbook.sources.warehouse import Warehouse
from tierbook.statements import diagnostics
from tierbook.statements.batch import StatementBatch
from tierbook.statements.formats import grouped, ledger
from tierbook.statements.overwrites import find_overwritten_months
from tierbook.statements.sheets import Sheets
from tierbook.statements.validation import find_reps_without_rates, validate_statements


def validate_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each statement's validation status and write the findings to `statement_findings`."""
    validation = validate_statements(Inputs(spark, data_dir))
    Warehouse(spark, output_dir).publish("statement_findings", validation.findings)
    return validation.verdicts.select("upload_id", "layout", "status", "line_count")


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's missing required headers and the layout it would match instead."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.find_layout_mismatches(
        inputs["uploads"], inputs["statement_rows"]
    )


def blank_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the blank columns of each cleaned line before corrections are applied."""
    return diagnostics.find_records_with_blanks(StatementBatch(Inputs(spark, data_dir)))


def nonpositive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger lines with a zero or negative amount. These are non-blocking warnings."""
    sheets = Sheets(Inputs(spark, data_dir), ledger.LAYOUT, read_once=True)
    return diagnostics.find_nonpositive_ledger_lines(sheets)


def unknown_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reps in each pending statement who have no commission rates."""
    inputs = Inputs(spark, data_dir)
    return find_reps_without_rates(StatementBatch(inputs).lines(), inputs["rep_rates"])


def suggest_rep_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unknown rep names in pending statements to known reps to identify likely misspellings."""
    return fuzzy_match_reps(
        unknown_reps(spark, data_dir), Inputs(spark, data_dir)["rep_rates"]
    )


def overwrite_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise by month the stored lines and sales that each pending statement would overwrite."""
    inputs = Inputs(spark, data_dir)
    return find_overwritten_months(
        StatementBatch(inputs).lines(), inputs["master_lines"]
    )


def profile_statement_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw values in every column of every layout to detect format drift."""
    inputs = Inputs(spark, data_dir)
    layouts = [
        *diagnostics.LAYOUTS_WITH_HEADERS,
        territories.SHEET,
        rates.SHEET,
        objectives.SHEET_LAYOUT,
        services.SHEET,
    ]
    return diagnostics.profile_columns(
        inputs["uploads"], inputs["statement_rows"], layouts
    )


def reconcile_statement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the totals printed in grouped statements against the loaded lines."""
    return diagnostics.reconcile_total_rows(
        Sheets(Inputs(spark, data_dir), grouped.LAYOUT)
    )


def reupload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines added or removed when a statement was re-uploaded."""
    return diagnostics.diff_upload_versions(StatementBatch(Inputs(spark, data_dir)))
