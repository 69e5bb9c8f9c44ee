"""Queries that report on sales, objectives and history.

Queries that take a `selection` or `user_id` read only the relevant lines and return that subset of the full report.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierbook.commission.pricing import get_effective_rates, price_lines
from tierbook.operators.sizing import limit_split_size
from tierbook.operators.staging import materialize
from tierbook.reports import explore, history, performance, planning, trends
from tierbook.reports.requests import (
    commission_by_user,
    performance_by_user,
    commission_by_request,
    performance_by_request,
)
from tierbook.reports.selection import SelectedInputs, Selection, select_inputs
from tierbook.sources.exports import read_csv, write_csv
from tierbook.sources.inputs import Inputs
from tierbook.sources.warehouse import Warehouse
from tierbook.statements.formats import payment
from tierbook.statements.sheets import Sheets

EXPORT_FILTERS: history.Filters = {
    "grouped": {"state": ["CA", "TX", "NY", "FL"]},
    "remittance": {"contract": ["GPO-A", "GPO-B"]},
}

REPORT_YEAR = 2025
DEFAULT_REQUESTS = (
    Selection(2025),
    Selection(2025, rep="House Account"),
    Selection(2024, product_line="DÉCOR"),
    Selection(2026, rep="House Account", product_line="Storage"),
)


def _build_facts(inputs: Inputs) -> DataFrame:
    return price_lines(inputs["master_lines"], get_effective_rates(inputs["rep_rates"]))


def _build_group_months(inputs: Inputs) -> DataFrame:
    return performance.group_months(_build_facts(inputs), inputs["tier_thresholds"])


def monthly_performance(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(),
    user_id: int | None = None,
) -> DataFrame:
    """Report monthly sales against objective, revenue, payout and margin for every rep and product line slice."""
    inputs, selection = select_inputs(Inputs(spark, data_dir), selection, user_id)
    report = performance.performance_by_month(
        _build_group_months(inputs), inputs["rep_objectives"]
    )
    return report.filter(selection.covers("report_year"))


def ytd_summary(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(),
    user_id: int | None = None,
) -> DataFrame:
    """Report yearly sales, revenue, payout and margin for every rep and product line slice."""
    inputs, selection = select_inputs(Inputs(spark, data_dir), selection, user_id)
    return performance.performance_by_year(_build_group_months(inputs)).filter(
        selection.covers("report_year")
    )


def requested_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests: Sequence[Selection] = DEFAULT_REQUESTS,
) -> DataFrame:
    """Report monthly performance and yearly totals for each request, using a single scan of the required lines.

    Each request must specify a year. Commission reports are written to `requested_commission_reports`.
    """
    if not requests or any(request.year is None for request in requests):
        raise ValueError("Give at least one request, and a year in each")
    inputs = SelectedInputs(Inputs(spark, data_dir), requests)
    group_months = materialize(_build_group_months(inputs), "group-months")
    commission = commission_by_request(
        performance.select_payout_months(group_months), requests
    )
    Warehouse(spark, output_dir).publish("requested_commission_reports", commission)
    return performance_by_request(
        performance.performance_by_month(group_months, inputs["rep_objectives"]),
        requests,
    )


def user_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = Selection(),
    user_id: int | None = None,
) -> DataFrame:
    """Report one year's monthly performance for one or all users, filtered by each user's access rights.

    The year defaults to `REPORT_YEAR`. Commission reports are written to `user_commission_reports`.
    """
    selection = replace(selection, year=selection.year or REPORT_YEAR)
    inputs, selection = select_inputs(Inputs(spark, data_dir), selection, user_id)
    access = (
        inputs["user_access"]
        if user_id is None
        else inputs["user_access"].filter(F.col("user_id") == user_id)
    )
    group_months = materialize(
        _build_group_months(inputs).filter(selection.covers("comm_year")),
        "group-months",
    )
    commission = commission_by_user(
        performance.select_payout_months(group_months), access, selection.rep
    )
    Warehouse(spark, output_dir).publish("user_commission_reports", commission)
    slices = performance.performance_by_month(
        group_months, inputs["rep_objectives"]
    ).filter(selection.covers("report_year"))
    return performance_by_user(slices, access, selection.rep).select(
        "user_id",
        "sees_all",
        "report_year",
        "line_key",
        "month_no",
        *performance.METRICS.values(),
    )


def performance_summary_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = Selection(),
    user_id: int | None = None,
) -> DataFrame:
    """Return monthly performance as a formatted table and write its chart series to `performance_chart`."""
    warehouse = Warehouse(spark, output_dir)
    metrics = warehouse.publish(
        "monthly_performance", monthly_performance(spark, data_dir, selection, user_id)
    )
    warehouse.publish("performance_chart", performance.build_chart_series(metrics))
    # Limit the split size: each task buffers its whole split for the shuffle, at roughly 20x its size on disk.
    with limit_split_size(spark):
        return materialize(performance.summary_grid(metrics), "summary-grid")


def rep_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all reps by attainment of their yearly objective."""
    inputs = Inputs(spark, data_dir)
    return performance.rank_by_attainment(
        inputs["master_lines"], inputs["rep_objectives"]
    )


def objective_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's objectives and thresholds by product line and rep, with product line subtotals."""
    inputs = Inputs(spark, data_dir)
    return planning.objectives_by_line_and_rep(
        inputs["rep_objectives"], inputs["tier_thresholds"]
    )


def upload_status_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalise the manually maintained upload status matrix, overwrite the stored table and return it."""
    upload_status = planning.normalize_upload_status(
        Inputs(spark, data_dir)["upload_status"]
    )
    return Warehouse(spark, output_dir).publish("upload_status", upload_status)


def audit_upload_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manual upload status flags that do not match the stored lines for the latest revenue year."""
    inputs = Inputs(spark, data_dir)
    return planning.find_status_mismatches(
        inputs["upload_status"], inputs["master_lines"]
    )


def sales_history_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    filters: history.Filters = EXPORT_FILTERS,
) -> DataFrame:
    """Export each source's filtered lines as CSV sorted by rep, and read the exported rows back.

    Files are written to `sales_history` in the output directory. Fails if an export already exists there.
    """
    lines = history.get_sales_history(Inputs(spark, data_dir)["master_lines"], filters)
    path = Warehouse(spark, output_dir).path("sales_history")
    schema = write_csv(
        lines,
        path,
        folder_by="source",
        order_by=[F.asc_nulls_last("sales_rep"), "line_id"],
    )
    detail_columns = lines.drop("line_id", "source").columns
    return read_csv(spark, path, schema).select(
        "line_id", "source", "position", *detail_columns
    )


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size and date range of each source that has sales."""
    return history.summarize_sources(Inputs(spark, data_dir)["master_lines"])


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted options for each cascading report filter."""
    inputs = Inputs(spark, data_dir)
    return history.build_filter_options(
        inputs["master_lines"], inputs["rep_objectives"]
    )


def user_scoped_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the facts visible to each user by year. Use `explore.filter_visible_facts` for one user's rows."""
    inputs = Inputs(spark, data_dir)
    return explore.totals_by_user(_build_facts(inputs), inputs["user_access"])


def audit_user_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user accounts with a missing or duplicate email, an unexpected permission, or a rep without rates."""
    inputs = Inputs(spark, data_dir)
    return explore.validate_user_accounts(inputs["user_access"], inputs["rep_rates"])


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals for every combination of year, source, product line and rep category."""
    inputs = Inputs(spark, data_dir)
    return explore.build_sales_cube(
        inputs["master_lines"], get_effective_rates(inputs["rep_rates"])
    )


def sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rep's monthly sales with year-to-date, trailing-year and prior-year metrics."""
    return trends.compute_rep_sales_trend(Inputs(spark, data_dir)["master_lines"])


def commission_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of the lag, in months, between a sale's revenue and commission periods."""
    return trends.compute_lag_distribution(Inputs(spark, data_dir)["master_lines"])


def payment_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time to payment and outstanding balances for the clients in the payment statements."""
    sheets = Sheets(Inputs(spark, data_dir), payment.LAYOUT)
    return trends.compute_payment_aging(
        payment.clean(sheets.data_rows(payment.LAYOUT), sheets.order(payment.LAYOUT))
    )
