"""What-if analysis of plan cost for changed lines, territories, rates or thresholds, and deferred balances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierbook.commission.pricing import price_lines
from tierbook.commission.tiers import (
    GROUP_KEY,
    aggregate_by_group,
    compute_monthly_payouts,
)
from tierbook.functions.money import as_total, total, totals
from tierbook.functions.periods import period_year
from tierbook.operators.joins import lookup_join, union_all
from tierbook.operators.ordered import RowOrder, with_running_totals
from tierbook.operators.reshape import fill_missing_months
from tierbook.operators.staging import materialize
from tierbook.portfolio.attribution import with_dated_territory

REP_YEAR_KEY = ("sales_rep", "comm_year")

_PRODUCT_LINE_YEAR_KEY = ("line_key", "comm_year")


def compare_payouts(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare two sets of monthly payouts summed by `keys`, treating a missing side as 0."""
    sides = {"payout_before": before, "payout_after": after}
    return (
        union_all(
            payouts.select(*keys, F.col("payout").alias(name))
            for name, payouts in sides.items()
        )
        .groupBy(*keys)
        .agg(*totals(*sides))
        .withColumn(
            "difference", as_total(F.col("payout_after") - F.col("payout_before"))
        )
    )


def compute_payout_adjustments(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the `adjustment` owed for each group and month whose payout changed."""
    comparison = compare_payouts(before, after, [*GROUP_KEY, "comm_month"])
    return comparison.filter(F.col("difference") != 0).withColumnRenamed(
        "difference", "adjustment"
    )


def compute_territory_impact(
    lines: DataFrame, territories: DataFrame, rates: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Compute each rep's annual payout change from reassigning lines by effective-dated territory.

    Reassigned lines are priced at the territory owner's rates.
    """
    with_owner = with_dated_territory(lines, territories).withColumn(
        "owner", F.coalesce("territory_rep", "sales_rep")
    )
    columns = (
        "sales_rep",
        "owner",
        "product_line",
        "comm_period",
        "sales_amount",
        "revenue_amount",
    )
    baseline = materialize(with_owner.select(*columns), "owned-lines")
    reassigned = baseline.withColumn("sales_rep", F.col("owner"))
    before, after = (
        compute_monthly_payouts(price_lines(scenario, rates), thresholds)
        for scenario in (baseline, reassigned)
    )
    reassignment_counts = (
        baseline.filter(~F.col("sales_rep").eqNullSafe(F.col("owner")))
        .select(
            period_year("comm_period").alias("comm_year"),
            F.expr("stack(2, owner, true, sales_rep, false)").alias(
                "sales_rep", "gained"
            ),
        )
        .groupBy(*REP_YEAR_KEY)
        .agg(
            F.count_if("gained").alias("lines_gained"),
            F.count_if(~F.col("gained")).alias("lines_lost"),
        )
    )
    return (
        compare_payouts(before, after, REP_YEAR_KEY)
        .join(reassignment_counts, list(REP_YEAR_KEY), "left")
        .fillna({"lines_gained": 0, "lines_lost": 0})
        .select(
            *REP_YEAR_KEY,
            "lines_gained",
            "lines_lost",
            "payout_before",
            "payout_after",
            "difference",
        )
    )


def _aggregate_group_years(payouts: DataFrame) -> DataFrame:
    """Aggregate the values that determine each group's annual payout.

    A group earns its `differential` if its `peak` cumulative sales reach the threshold.
    """
    return aggregate_by_group(
        payouts,
        F.max("cum_sales").alias("peak"),
        *totals(tier1="tier1", differential="tier2_diff"),
    )


def compute_scaled_threshold_costs(
    payouts: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Compute plan cost per product line and year with all thresholds scaled to each of `percents`."""
    meets_threshold = F.col("peak") * 100 >= F.col("threshold") * F.col(
        "threshold_percent"
    )
    tier2_cost = total("differential", where=meets_threshold)
    return (
        _aggregate_group_years(payouts)
        .withColumn("threshold_percent", F.explode(F.lit(list(percents))))
        .groupBy("threshold_percent", "comm_year", "line_key")
        .agg(
            F.count("*").alias("group_count"),
            F.count_if(meets_threshold).alias("crossed_count"),
            as_total(total("tier1") + tier2_cost).alias("payout"),
            tier2_cost.alias("tier2_cost"),
        )
    )


def find_break_even_thresholds(payouts: DataFrame) -> DataFrame:
    """Find the lowest flat whole-dollar threshold that stays within current cost, per product line and year.

    A flat threshold applies to all reps, and lowering it qualifies groups in descending order of peak sales.
    Differentials can be negative, so cost is not monotonic; the result is one dollar above the first peak
    at which cost exceeds the budget.
    """
    group_years = materialize(_aggregate_group_years(payouts), "group-years")
    budgets = group_years.groupBy(*_PRODUCT_LINE_YEAR_KEY).agg(
        total("differential", where=F.isnotnull("crossing_month")).alias("budget")
    )
    peak_buckets = (
        group_years.filter(F.col("peak") >= 0)
        .groupBy(
            *_PRODUCT_LINE_YEAR_KEY, (-F.floor("peak")).cast("bigint").alias("depth")
        )
        .agg(
            F.sum("differential").alias("step_cost"), F.count("*").alias("step_groups")
        )
    )
    running_costs = with_running_totals(
        peak_buckets,
        RowOrder(_PRODUCT_LINE_YEAR_KEY, "depth"),
        {"cost": "step_cost", "groups": "step_groups"},
    )

    def build_result(threshold: Column, cost: Column, count: Column) -> Column:
        return F.struct(
            threshold.alias("flat_threshold"),
            as_total(cost).alias("flat_cost"),
            count.alias("crossed_count"),
        )

    above_peak_result = build_result(
        1 - F.col("depth"),
        F.col("cost") - F.col("step_cost"),
        F.col("groups") - F.col("step_groups"),
    )
    zero_threshold_result = build_result(
        F.lit(0).cast("bigint"), F.sum("step_cost"), F.zeroifnull(F.sum("step_groups"))
    )
    break_even = F.coalesce(
        F.max(F.when(F.col("cost") > F.col("budget"), above_peak_result)),
        zero_threshold_result,
    )
    return (
        union_all(
            [lookup_join(running_costs, budgets, _PRODUCT_LINE_YEAR_KEY), budgets]
        )
        .groupBy(*_PRODUCT_LINE_YEAR_KEY, "budget")
        .agg(F.when(F.col("budget") >= 0, break_even).alias("flat"))
        .select(*_PRODUCT_LINE_YEAR_KEY, "budget", "flat.*")
    )


def compute_deferred_balances(payouts: DataFrame) -> DataFrame:
    """Compute the monthly roll-forward of deferred tier-2 differentials per product line.

    Differentials are `deferred` while a group is in tier 1, `released` when it crosses its threshold, and
    `lapsed` in December if it never does.
    """
    amount_columns = ("deferred", "released", "lapsed")
    # Emit two entries per group and month: the deferral, and its reversal in the month it is released or lapses.
    ledger_entries = F.expr(
        """stack(2,
            comm_month, held, NULL, NULL,
            coalesce(crossing_month, 12), NULL, if(crosses, held, NULL), if(crosses, NULL, held))"""
    )
    monthly_totals = (
        payouts.filter(F.isnotnull("threshold"))
        .withColumns(
            {
                "held": F.when(F.col("phase") == "tier1", F.col("tier2_diff")),
                "crosses": F.isnotnull("crossing_month"),
            }
        )
        .select(
            *_PRODUCT_LINE_YEAR_KEY, ledger_entries.alias("comm_month", *amount_columns)
        )
        .groupBy(*_PRODUCT_LINE_YEAR_KEY, "comm_month")
        .agg(*totals(*amount_columns))
    )
    net_change = F.col("deferred") - F.col("released") - F.col("lapsed")
    balance = F.sum(net_change).over(
        Window.partitionBy(*_PRODUCT_LINE_YEAR_KEY).orderBy("comm_month")
    )
    return fill_missing_months(
        monthly_totals, _PRODUCT_LINE_YEAR_KEY, "comm_month", amount_columns
    ).withColumn("balance", as_total(balance))
