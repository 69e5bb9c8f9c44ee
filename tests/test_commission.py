"""Test commission calculations and reports against hand-calculated examples."""

from decimal import Decimal

import pytest

from tests.helpers import assert_same_rows, parse_date, make_df
from tierbook.commission.pricing import get_effective_rates, build_facts, price_lines
from tierbook.commission.scenarios import (
    compute_deferred_balances,
    find_break_even_thresholds,
)
from tierbook.commission.tiers import (
    compute_line_payouts,
    compute_monthly_payouts,
    with_tier2_period,
)
from tierbook.portfolio.attribution import TerritoryRule, attribute_rep
from tierbook.reports import explore, history, performance
from tierbook.reports.selection import Selection


def make_line(month, sales, rep="Ann", **overrides):
    amounts = {"sales_amount": Decimal(sales), "revenue_amount": Decimal(sales) / 10}
    return (
        {
            "sales_rep": rep,
            "product_line": "Storage",
            "comm_period": f"2025-{month:02d}",
        }
        | amounts
        | overrides
    )


def make_rates_df(spark, **rates_by_rep):
    rows = [
        (0, 1, rep, None, *map(Decimal, rates)) for rep, rates in rates_by_rep.items()
    ]
    return get_effective_rates(make_df(spark, "rep_rates", rows))


def make_thresholds_df(spark, **thresholds_by_rep):
    rows = [
        (0, 1, "STORAGE", rep.upper(), 2025, amount and Decimal(amount))
        for rep, amount in thresholds_by_rep.items()
    ]
    return make_df(spark, "tier_thresholds", rows)


@pytest.fixture(scope="module")
def facts(spark):
    """Build priced lines whose cumulative sales reach 10,000 in April and drop below it after a return in May."""
    lines = [
        make_line(1, 4000),
        make_line(2, 3000),
        make_line(4, 3000, product_line="storage"),
        make_line(5, -2000),
        make_line(6, 1000),
    ]
    return price_lines(
        make_df(spark, "master_lines", lines), make_rates_df(spark, Ann=("0.3", "0.5"))
    )


@pytest.mark.parametrize(
    ("threshold", "expected"),
    [
        ("10000", [120, 90, 290, -100, 50]),
        ("10000.01", [120, 90, 90, -60, 30]),
        (None, [120, 90, 90, -60, 30]),
        ("0", [200, 150, 150, -100, 50]),
    ],
)
def test_threshold_crossing_pays_deferred_differentials_and_is_permanent(
    spark, facts, threshold, expected
):
    payouts_df = compute_monthly_payouts(
        facts, make_thresholds_df(spark, Ann=threshold)
    )
    assert [
        row.payout for row in payouts_df.orderBy("comm_month").collect()
    ] == expected


def test_tier2_period_is_set_from_crossing_month_onward(spark, facts):
    result_df = with_tier2_period(
        facts, make_thresholds_df(spark, Ann="10000")
    ).orderBy("comm_period")
    assert [row.tier2_period for row in result_df.collect()] == [
        None,
        None,
        "2025-04",
        "2025-04",
        "2025-04",
    ]


def test_line_payouts_sum_to_monthly_payouts(spark, facts):
    thresholds_df = make_thresholds_df(spark, Ann="10000")
    unpivoted_df = compute_line_payouts(facts, thresholds_df).selectExpr(
        "stack(2, comm_period, tier1_amount, tier2_paid_in, tier2_diff) AS (paid_in, amount)"
    )
    monthly_totals = (
        unpivoted_df.groupBy("paid_in").sum("amount").orderBy("paid_in").collect()
    )
    assert [amount for _, amount in monthly_totals] == [120, 90, 290, -100, 50]


def test_deferred_differentials_are_released_or_expire(spark, facts):
    def collect_balances(threshold):
        balances_df = compute_deferred_balances(
            compute_monthly_payouts(facts, make_thresholds_df(spark, Ann=threshold))
        ).orderBy("comm_month")
        return [row.balance for row in balances_df.collect()]

    assert collect_balances("10000") == [80, 140, 140] + [0] * 9
    assert collect_balances("20000") == [80, 140, 140, 200, 160] + [180] * 6 + [0]


def test_differential_is_rounded_after_subtracting_rates(spark):
    lines_df = make_df(
        spark,
        "master_lines",
        [make_line(1, "0.5"), make_line(1, "-0.5"), make_line(1, 1, rep="ANN")],
    )
    priced_df = price_lines(lines_df, make_rates_df(spark, Ann=("0.1", "0.25"))).select(
        "tier1_amount", "tier2_diff"
    )
    cent = Decimal("0.01")
    assert_same_rows(priced_df, [(cent, cent), (-cent, -cent), (None, None)])


def test_break_even_threshold_handles_non_monotonic_cost(spark):
    """The cost exceeds the budget at a threshold of 2,000 but not at 1,000, because Cy's differential is negative."""
    lines_df = make_df(
        spark,
        "master_lines",
        [make_line(1, 3000), make_line(1, "2000.5", "Bo"), make_line(1, 1000, "Cy")],
    )
    facts_df = price_lines(
        lines_df,
        make_rates_df(spark, Ann=("0.1", "0.2"), Bo=("0.1", "0.2"), Cy=("0.9", "0.1")),
    )
    break_even_df = find_break_even_thresholds(
        compute_monthly_payouts(facts_df, make_thresholds_df(spark, Ann="1"))
    )
    assert_same_rows(break_even_df, [("storage", 2025, 30, 2001, 30, 1)])


def test_sale_is_attributed_to_first_territory_effective_on_sale_date(spark):
    territories = [
        (
            1,
            1,
            "payment",
            "Client Name",
            " Clinic",
            "Ann",
            parse_date("2025-01-01"),
            parse_date("2025-03-31"),
        ),
        (
            2,
            1,
            "payment",
            "Client Name",
            "Clinic",
            "Bo",
            parse_date("2025-03-15"),
            None,
        ),
    ]
    expected = [
        (None, None),
        (parse_date("2024-12-31"), None),
        (parse_date("2025-01-01"), "Ann"),
        (parse_date("2025-03-31"), "Ann"),
    ]
    expected.append((parse_date("2025-04-01"), "Bo"))
    sales_df = make_df(
        spark,
        "rev_date date, client string",
        [(rev_date, "Clinic") for rev_date, _ in expected],
    )
    rule = TerritoryRule("payment", "client", dated=True)
    assert_same_rows(
        attribute_rep(sales_df, make_df(spark, "territories", territories), rule).drop(
            "client"
        ),
        expected,
    )


def test_december_revenue_commissioned_in_january_is_paid_next_year(spark):
    lines_df = make_df(
        spark, "master_lines", [make_line(1, -1000, rev_date=parse_date("2024-12-31"))]
    )
    facts_df = price_lines(lines_df, make_rates_df(spark, Ann=("0.3", "0.5")))
    group_months_df = performance.group_months(facts_df, make_thresholds_df(spark))
    monthly_df = performance.performance_by_month(
        group_months_df, make_df(spark, "rep_objectives", [])
    )
    margins_df = monthly_df.filter("margin != 0").select("month_no", "margin")
    assert_same_rows(margins_df.filter(performance.matches_slice(2024)), [(12, -100)])
    assert_same_rows(
        margins_df.filter(performance.matches_slice(2025, "Ann", "STORAGE")), [(1, 30)]
    )
    assert_same_rows(
        performance.build_chart_series(monthly_df).select("sales").distinct(), [(0,)]
    )


def test_users_see_own_rep_rows_and_admins_see_all_rows(spark):
    facts_df = make_df(
        spark,
        "master_lines",
        [make_line(1, 1), make_line(1, 1, "Bo"), make_line(1, 1, None)],
    )
    users = [
        (1, "Ann", None, "USER"),
        (2, "Ann", None, "admin"),
        (3, None, None, "user"),
        (4, "Ann", None, None),
    ]
    access_df = make_df(spark, "user_access", users)
    assert [
        explore.filter_visible_facts(facts_df, access_df, user_id).count()
        for user_id in range(1, 6)
    ] == [1, 3, 0, 0, 0]


def test_source_filters_and_selections_return_matching_lines(spark):
    rows = [
        make_line(
            1,
            1,
            line_id=1,
            source="grouped",
            state="CA",
            rev_date=parse_date("2024-12-01"),
        ),
        make_line(1, 1, "Bo", line_id=2, source="grouped", state="CA"),
        make_line(1, 1, line_id=3, source="grouped"),
        make_line(1, 1, "Bo", line_id=4, source="ledger", product_line="Lighting"),
    ]
    facts_df = build_facts(make_df(spark, "master_lines", rows), make_rates_df(spark))
    filters = {"grouped": {"state": ["CA"], "sales_rep": ["Ann"], "zip": []}}

    def collect_line_ids(df):
        return sorted(row.line_id for row in df.collect())

    assert collect_line_ids(history.filter_lines(facts_df, filters)) == [1, 4]
    assert collect_line_ids(facts_df.filter(Selection(2024).needs_line())) == [1]
    assert collect_line_ids(
        facts_df.filter(Selection(2025, rep="Bo", product_line="storage").needs_line())
    ) == [2]
