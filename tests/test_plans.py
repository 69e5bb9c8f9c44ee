"""Test physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import physical_plan
from tierbook.plans import analysis, payouts, reporting
from tierbook.reports.selection import Selection
from tierbook.session import changed_settings
from tierbook.sources.inputs import Inputs
from tierbook.statements.validation import _find_blank_required_values


def get_query_plan(query, spark, input_dir, **kwargs):
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        return physical_plan(query(spark, input_dir, **kwargs))


def test_commission_report_scans_master_lines_once_with_column_pruning(
    spark, sample_dir
):
    scans = re.findall(
        r"master_lines.*ReadSchema: (.*)",
        get_query_plan(payouts.commission_report, spark, sample_dir),
    )
    assert [re.findall(r"(\w+):", scan) for scan in scans] == [
        ["comm_period", "sales_rep", "product_line", "sales_amount", "revenue_amount"]
    ]


def test_tiered_payout_adds_one_shuffle_to_its_three_input_shuffles(spark, sample_dir):
    assert (
        get_query_plan(payouts.tiered_payout, spark, sample_dir).count(
            "Exchange hashpartitioning"
        )
        == 4
    )


def test_source_filter_is_pushed_down_to_every_scan(spark, sample_dir):
    scans = re.findall(
        r"FileScan.*master_lines.*",
        get_query_plan(payouts.ledger_tier2_dates, spark, sample_dir),
    )
    assert scans and all("EqualTo(source,ledger)" in scan for scan in scans)


def test_top_customers_applies_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_query_plan(analysis.top_customers, spark, sample_dir),
    )


@pytest.mark.parametrize(
    "query",
    [reporting.monthly_performance, reporting.ytd_summary, payouts.commission_report],
)
def test_filtered_report_scans_master_lines_once_with_rep_and_year_pushed_down(
    spark, sample_dir, query
):
    plan = get_query_plan(query, spark, sample_dir, selection=Selection(2025, "Ann"))
    [pushed_filters] = re.findall(r"FileScan.*master_lines.*PushedFilters: (.*)", plan)
    assert (
        "EqualTo(sales_rep,Ann)" in pushed_filters
        and "StringStartsWith(comm_period,2025-)" in pushed_filters
    )


def test_export_sorts_once_without_staging(spark, sample_dir, monkeypatch):
    plans, original_csv = [], DataFrameWriter.csv
    monkeypatch.delattr(DataFrameWriter, "parquet")
    monkeypatch.setattr(
        DataFrameWriter,
        "csv",
        lambda writer, path: plans.append(physical_plan(writer._df))
        or original_csv(writer, path),
    )
    reporting.sales_history_export(spark, sample_dir)
    [plan] = plans
    assert re.findall(r"Exchange (\w+)", plan.partition("== Initial Plan ==")[0]) == [
        "rangepartitioning"
    ]


def test_blank_value_check_filters_to_invalid_lines_and_avoids_string_casts(
    spark, sample_dir
):
    master_df = Inputs(spark, sample_dir)["master_lines"]
    lines_df = master_df.selectExpr(
        "*", "1 AS upload_id", "line_id AS row_no", "source AS layout"
    )
    plan = physical_plan(_find_blank_required_values(lines_df))
    assert "Filter isnotnull(coalesce(" in plan
    assert not re.search(
        r"cast\((sales_amount|revenue_amount|rev_date)#\d+ as string", plan
    )
