"""Queries on thresholds, payouts and the cost of the commission plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierbook.commission import alternatives, scenarios, tiers
from tierbook.commission.pay_runs import compute_pay_runs
from tierbook.commission.pricing import get_effective_rates, price_lines
from tierbook.portfolio import rates
from tierbook.reports.commission import build_agency_report, build_rep_reports
from tierbook.reports.selection import Selection, select_inputs
from tierbook.sources.inputs import Inputs
from tierbook.statements.sheets import Sheets

_TIER2_STAMP_COLUMNS = (
    "line_id",
    "sales_rep",
    "product_line",
    "comm_period",
    "tier2_period",
)


def _compute_payouts(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(),
    user_id: int | None = None,
) -> DataFrame:
    inputs, selection = select_inputs(Inputs(spark, data_dir), selection, user_id)
    lines = inputs["master_lines"].filter(selection.is_commissioned())
    return tiers.compute_monthly_payouts(
        price_lines(lines, get_effective_rates(inputs["rep_rates"])),
        inputs["tier_thresholds"],
    )


def tiered_payout(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(),
    user_id: int | None = None,
) -> DataFrame:
    """Compute monthly commission per rep and product line.

    Reps earn tier 1 below the threshold, a catch-up in the month they reach it, and both tiers afterwards.
    """
    return _compute_payouts(spark, data_dir, selection, user_id).select(
        *tiers.GROUP_KEY,
        "comm_month",
        "sales",
        "cum_sales",
        "threshold",
        "tier1",
        "tier2_diff",
        "phase",
        "payout",
    )


def commission_report(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(),
    user_id: int | None = None,
) -> DataFrame:
    """Report the agency's commission payouts per product line and month for every year."""
    return build_agency_report(_compute_payouts(spark, data_dir, selection, user_id))


def rep_commission_reports(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(),
    user_id: int | None = None,
) -> DataFrame:
    """Build each rep's yearly commission report, including the threshold for each product line."""
    return build_rep_reports(_compute_payouts(spark, data_dir, selection, user_id))


def pay_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount owed to each rep as of each month-end pay run, with true-ups for late statements."""
    inputs = Inputs(spark, data_dir)
    facts = price_lines(
        inputs["master_lines"], get_effective_rates(inputs["rep_rates"])
    )
    return compute_pay_runs(facts, inputs["tier_thresholds"])


def payout_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break monthly payouts down by line, showing the commission earned and when its tier-2 portion is paid."""
    inputs = Inputs(spark, data_dir)
    facts = price_lines(
        inputs["master_lines"], get_effective_rates(inputs["rep_rates"])
    )
    return tiers.compute_line_payouts(facts, inputs["tier_thresholds"]).select(
        "line_id",
        "sales_rep",
        "product_line",
        "comm_period",
        "tier1_amount",
        "tier2_diff",
        "tier2_paid_in",
        "earned",
    )


def stamp_tier2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each line with the month its rep reached tier 2 for the product line, if reached by the line's month."""
    inputs = Inputs(spark, data_dir)
    return tiers.with_tier2_period(
        inputs["master_lines"], inputs["tier_thresholds"]
    ).select(*_TIER2_STAMP_COLUMNS)


def ledger_tier2_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tier-2 dates from ledger lines only, using exact name matching and the latest threshold entered."""
    inputs = Inputs(spark, data_dir)
    ledger_lines = inputs["master_lines"].filter(F.col("source") == "ledger")
    return tiers.with_tier2_period(
        ledger_lines, inputs["tier_thresholds"], tiers.EXACT_LATEST
    ).select(*_TIER2_STAMP_COLUMNS)


def threshold_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which reps reached a threshold and when, and flag missing thresholds."""
    inputs = Inputs(spark, data_dir)
    return tiers.build_threshold_notices(
        inputs["master_lines"], inputs["tier_thresholds"]
    )


def provisional_tier2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ledger line's provisional tier-2 date, based on revenue instead of sales."""
    inputs = Inputs(spark, data_dir)
    return alternatives.compute_provisional_tier2_periods(
        inputs["master_lines"], inputs["tier_thresholds"], "ledger"
    )


def payout_by_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's shortfall if tier 2 were paid only from its start month, with no catch-up."""
    return alternatives.compute_non_retroactive_payouts(
        _compute_payouts(spark, data_dir)
    )


def territory_payout_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rep's yearly payout change if past sales were reattributed by effective-dated territories."""
    inputs = Inputs(spark, data_dir)
    return scenarios.compute_territory_impact(
        inputs["master_lines"],
        inputs["territories"],
        get_effective_rates(inputs["rep_rates"]),
        inputs["tier_thresholds"],
    )


def rate_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rep's yearly payout change if all past sales were repriced at the uploaded rates."""
    inputs = Inputs(spark, data_dir)
    new_rates = rates.preview_effective_rates(
        Sheets(inputs, rates.SHEET), inputs["rep_rates"]
    )
    new_payouts = tiers.compute_monthly_payouts(
        price_lines(inputs["master_lines"], new_rates), inputs["tier_thresholds"]
    )
    return scenarios.compare_payouts(
        _compute_payouts(spark, data_dir), new_payouts, scenarios.REP_YEAR_KEY
    )


def threshold_scenarios(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (50, 75, 100, 125, 150),
) -> DataFrame:
    """Compute the plan's cost with all thresholds scaled by each of the given percentages."""
    return scenarios.compute_scaled_threshold_costs(
        _compute_payouts(spark, data_dir), percents
    )


def threshold_for_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest threshold for all reps, per product line and year, that costs no more than the current plan."""
    return scenarios.find_break_even_thresholds(_compute_payouts(spark, data_dir))


def deferred_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly balance of tier-2 differentials that the agency may still have to pay."""
    return scenarios.compute_deferred_balances(_compute_payouts(spark, data_dir))
