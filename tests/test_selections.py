"""Test reports filtered by year, rep, product line or user."""

from decimal import Decimal

import pytest

from tests.helpers import (
    assert_same_rows,
    parse_date,
    parse_utc_timestamp,
    write_tables,
)
from tierbook.plans import payouts, reporting
from tierbook.reports.selection import Selection
from tierbook.sources.warehouse import Warehouse


def make_sale(line_id, rep, sale_date, period, amount, saved_at="2025-03-01"):
    keys = {
        "line_id": line_id,
        "office_id": 1,
        "source": "direct",
        "sales_rep": rep,
        "product_line": "Storage",
    }
    time_fields = {
        "rev_date": parse_date(sale_date),
        "comm_period": period,
        "saved_at": parse_utc_timestamp(saved_at),
    }
    return (
        keys
        | time_fields
        | {"sales_amount": Decimal(amount), "revenue_amount": Decimal(amount)}
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write input tables for two reps and return their directory.

    Ann reaches her tier threshold in February because of a sale from the previous December.
    A late-arriving return takes Bo back below the threshold.
    """
    users = [
        (1, "Ann", "User"),
        (2, "Ann", "admin"),
        (3, "Bo", "user"),
        (4, "Bo", None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("inputs"),
        master_lines=[
            make_sale(1, "Ann", "2024-12-20", "2025-01", 60, "2025-01-31 23:59:59"),
            make_sale(2, "Ann", "2025-02-03", "2025-02", 40),
            make_sale(3, "Bo", "2025-01-03", "2025-02", 10),
            make_sale(4, "Bo", "2025-01-04", "2025-02", -30, "2025-07-01"),
        ],
        rep_rates=[
            (n, 1, rep, None, Decimal("0.1"), Decimal("0.3"))
            for n, rep in enumerate(["Ann", "Bo"])
        ],
        tier_thresholds=[
            (1, 1, "storage", "ANN", 2025, Decimal(100)),
            (2, 1, "Storage", "Bo", 2025, Decimal(0)),
        ],
        user_access=[
            (user_id, rep, None, permission) for user_id, rep, permission in users
        ],
    )


@pytest.mark.parametrize(
    ("query", "year"),
    [
        (reporting.monthly_performance, "report_year"),
        (payouts.tiered_payout, "comm_year"),
    ],
)
def test_selection_matches_filtered_full_report(spark, sample_dir, query, year):
    all_rows = query(spark, sample_dir).collect()
    rep_rows = [
        row for row in all_rows if (row[year], row.sales_rep) == (2025, "House Account")
    ]
    product_line_rows = [
        row for row in all_rows if (row[year], row.line_key) == (2024, "storage")
    ]
    assert rep_rows and product_line_rows
    assert_same_rows(
        query(spark, sample_dir, Selection(2025, "House Account")), rep_rows
    )
    assert_same_rows(
        query(spark, sample_dir, Selection(2024, product_line="STORAGE")),
        product_line_rows,
    )


def test_rep_filter_does_not_bypass_user_permissions(spark, folder, tmp_path):
    def get_payout_totals(**kwargs):
        report_df = reporting.user_reports(
            spark, folder, str(tmp_path), **kwargs
        ).filter("line_key IS NULL")
        payout_by_user = dict(report_df.groupBy("user_id").sum("payout").collect())
        commission_df = (
            Warehouse(spark, str(tmp_path))
            .read("user_commission_reports")
            .filter("is_subtotal")
        )
        assert (
            dict(commission_df.select("user_id", "total").collect()) == payout_by_user
        )
        return payout_by_user

    assert get_payout_totals() == {1: 30, 2: 28, 3: -2}
    assert get_payout_totals(selection=Selection(rep="Ann")) == {1: 30, 2: 30}
    assert get_payout_totals(selection=Selection(rep="Ann"), user_id=3) == {}
    assert_same_rows(
        payouts.commission_report(spark, folder, user_id=3).select("total"),
        [(-2,), (-2,)],
    )
    assert payouts.commission_report(spark, folder, user_id=4).isEmpty()


def test_report_requests_are_independent(spark, folder, tmp_path):
    requests = [
        Selection(2025, "Ann"),
        Selection(2024),
        Selection(2025, product_line="STORAGE"),
        Selection(2025, "Cy"),
    ]
    report_df = reporting.requested_reports(spark, folder, str(tmp_path), requests)
    assert report_df.count() == 4 * 13
    annual_totals_df = report_df.filter("month_no IS NULL").select(
        "request_no", "sales", "payout"
    )
    assert_same_rows(
        annual_totals_df, [(1, 40, 30), (2, 60, 0), (3, 20, 28), (4, 0, 0)]
    )
    commission_df = (
        Warehouse(spark, str(tmp_path))
        .read("requested_commission_reports")
        .filter("NOT is_subtotal")
    )
    amounts_df = commission_df.select("request_no", "threshold", "january", "february")
    assert_same_rows(amounts_df, [(1, 100, 6, 24), (3, None, 6, 22)])


def test_pay_run_includes_only_lines_saved_by_month_end(spark, folder):
    assert_same_rows(
        payouts.pay_run_history(spark, folder).select(
            "sales_rep", "run_month", "crossing_period", "earned", "due"
        ),
        [
            ("Ann", "2025-01", None, 6, 6),
            ("Ann", "2025-03", "2025-02", 30, 24),
            ("Bo", "2025-03", "2025-02", 3, 3),
            ("Bo", "2025-07", None, -2, -5),
        ],
    )
