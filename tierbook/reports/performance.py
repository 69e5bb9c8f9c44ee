"""Performance reports: sales against objectives, revenue, payout and agency margin.

Sales and revenue are reported by revenue month and payouts by commission month, so the payout for December
revenue commissioned in January falls in the next year.

Metrics are computed for every *slice*: overall (scope `all`), per rep (`rep`), per product line (`line`)
and per rep and product line (`rep_line`). Lines without a rep are included only in the `all` and `line` scopes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.commission.tiers import (
    GROUP_KEY,
    THRESHOLD_KEY,
    apply_tier_rule,
    get_effective_thresholds,
    with_threshold_progress,
)
from tierbook.functions.money import (
    as_total,
    attainment,
    format_money,
    format_percent,
    total,
    totals,
)
from tierbook.functions.periods import MONTH_COLUMNS, period_month, period_year
from tierbook.operators.joins import union_all, filter_not_null
from tierbook.operators.ordered import rank_rows
from tierbook.operators.reshape import fill_missing_months, collect_months_to_map
from tierbook.operators.sizing import spread, estimate_task_count
from tierbook.operators.staging import materialize

SLICE_YEAR_KEYS = ("scope", "sales_rep", "line_key", "report_year")

# Additive metrics; the others are derived from these.
AMOUNT_COLUMNS = ("sales", "objective", "revenue", "payout")

# Maps summary grid row labels to metric columns, in display order.
METRICS = {
    "Sales Actual": "sales",
    "Sales Objective": "objective",
    "% to Objective": "attainment",
    "Revenue Actual": "revenue",
    "Commission Payout": "payout",
    "Agency Margin": "margin",
}


def group_months(facts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Aggregate each group by both revenue month and commission month in a single pass over the facts.

    Each row holds the sales (`sold`) and `revenue` recognised in that month. If `is_commissioned` is true, it also
    holds the `compute_monthly_payouts` columns for the lines commissioned in that month.
    """
    aggregated = facts.groupBy(
        "sales_rep",
        "product_line",
        "comm_period",
        F.trunc("rev_date", "month").alias("recognised"),
    )
    amount_columns = ("sales_amount", "revenue_amount", "tier1_amount", "tier2_diff")
    aggregated = aggregated.agg(*[F.sum(name).alias(name) for name in amount_columns])
    is_commissioned = F.col("is_commissioned")
    key_columns = {
        "rep_key": F.lower("sales_rep"),
        "line_key": F.lower("product_line"),
        "comm_year": F.when(is_commissioned, period_year("comm_period")).otherwise(
            F.year("recognised")
        ),
        "comm_month": F.when(is_commissioned, period_month("comm_period")).otherwise(
            F.month("recognised")
        ),
    }
    task_count = estimate_task_count(facts, thresholds)
    monthly_totals = (
        aggregated.withColumn("is_commissioned", F.explode(F.lit([True, False])))
        .filter(is_commissioned | F.isnotnull("recognised"))
        .withColumns(key_columns)
        .transform(spread, task_count, *THRESHOLD_KEY)
        .groupBy("rep_key", *GROUP_KEY, "comm_month")
        .agg(
            F.bool_or(is_commissioned).alias("is_commissioned"),
            F.min(F.when(is_commissioned, F.col("product_line"))).alias("product_line"),
            total("sales_amount", where=is_commissioned).alias("sales"),
            total("tier1_amount", where=is_commissioned).alias("tier1"),
            total("tier2_diff", where=is_commissioned).alias("tier2_diff"),
            total("sales_amount", where=~is_commissioned).alias("sold"),
            total("revenue_amount", where=~is_commissioned).alias("revenue"),
        )
    )
    effective_thresholds = get_effective_thresholds(thresholds, tasks=task_count)
    return apply_tier_rule(
        with_threshold_progress(
            monthly_totals, effective_thresholds, has_lines=is_commissioned
        )
    )


def select_payout_months(monthly_totals: DataFrame) -> DataFrame:
    """Filter `group_months` output to the rows that `compute_monthly_payouts` would return."""
    return filter_not_null(monthly_totals, "sales_rep").filter("is_commissioned")


def _select_actuals(monthly_totals: DataFrame) -> DataFrame:
    period_columns = "comm_year AS report_year", "comm_month AS month_no"
    return monthly_totals.selectExpr(
        "sales_rep", "line_key", *period_columns, "sold AS sales", "revenue", "payout"
    )


def _aggregate_by_slice(
    rows: DataFrame, keys: Sequence[str], amount_columns: Sequence[str]
) -> DataFrame:
    """Sum `amount_columns` by `keys` for all four scopes in one aggregation."""
    grouping_sets = ([], ["sales_rep"], ["line_key"], ["sales_rep", "line_key"])
    by_rep = F.grouping("sales_rep") == 0
    by_line = F.grouping("line_key") == 0
    scope = (
        F.when(by_rep & by_line, "rep_line")
        .when(by_rep, "rep")
        .when(by_line, "line")
        .otherwise("all")
    )
    has_null_key = (by_rep & F.isnull("sales_rep")) | (by_line & F.isnull("line_key"))
    slice_totals = rows.groupingSets(
        [[*names, *keys] for names in grouping_sets], "sales_rep", "line_key", *keys
    ).agg(F.when(~has_null_key, scope).alias("scope"), *totals(*amount_columns))
    return filter_not_null(slice_totals, "scope")


def _margin() -> Column:
    return as_total(F.col("revenue") - F.col("payout")).alias("margin")


def metric_columns() -> list[Column | str]:
    """Return the `AMOUNT_COLUMNS` plus the derived attainment and margin columns."""
    return [
        "sales",
        "objective",
        attainment("sales", "objective").alias("attainment"),
        "revenue",
        "payout",
        _margin(),
    ]


def performance_by_month(monthly_totals: DataFrame, objectives: DataFrame) -> DataFrame:
    """Compute monthly metrics from `group_months` output.

    Returns twelve rows for each slice and year that has an objective or a line, by revenue or commission month.
    """
    if task_count := estimate_task_count(monthly_totals, objectives):
        # Objectives compress to a byte or two each, so an input split holds too many rows for one task to aggregate.
        objectives = spread(
            objectives, task_count, "sales_rep", "product_line", "plan_year"
        )
    monthly_objectives = objectives.select(
        "sales_rep",
        F.lower("product_line").alias("line_key"),
        F.col("plan_year").alias("report_year"),
        F.col("plan_month").alias("month_no"),
        as_total("objective").alias("objective"),
    )
    slice_totals = _aggregate_by_slice(
        union_all([_select_actuals(monthly_totals), monthly_objectives]),
        ["report_year", "month_no"],
        AMOUNT_COLUMNS,
    )
    return fill_missing_months(
        slice_totals, SLICE_YEAR_KEYS, "month_no", AMOUNT_COLUMNS
    ).select(*SLICE_YEAR_KEYS, "month_no", *metric_columns())


def performance_by_year(monthly_totals: DataFrame) -> DataFrame:
    """Roll up `group_months` output for each slice and year that has a line, by revenue or commission month."""
    amount_columns = ("sales", "revenue", "payout")
    return _aggregate_by_slice(
        _select_actuals(monthly_totals), ["report_year"], amount_columns
    ).select(*SLICE_YEAR_KEYS, *amount_columns, _margin())


def matches_slice(
    year: int, rep: str | None = None, product_line: str | None = None
) -> Column:
    """Build a report predicate on year, rep (exact) and product line (case-insensitive); None selects the rollup."""
    return (
        (F.col("report_year") == year)
        & F.col("sales_rep").eqNullSafe(rep)
        & F.col("line_key").eqNullSafe(F.lower(F.lit(product_line)))
    )


def summary_grid(performance: DataFrame) -> DataFrame:
    """Pivot `performance_by_month` output into formatted text, with a row per metric and a column per month."""
    formatted_metrics = [
        format_percent(name) if name == "attainment" else format_money(name)
        for name in METRICS.values()
    ]
    month_exprs = [
        f"months[{month_no}].texts[place] AS {name}"
        for month_no, name in enumerate(MONTH_COLUMNS, start=1)
    ]
    # Collecting the months sorts a task's entire input, and one split of stored metrics would be gigabytes as text.
    repartitioned = spread(
        performance, estimate_task_count(performance), *SLICE_YEAR_KEYS
    )
    return (
        collect_months_to_map(
            repartitioned.withColumn("texts", F.array(*formatted_metrics)),
            SLICE_YEAR_KEYS,
            "month_no",
            ["texts"],
        )
        .select("*", F.posexplode(F.lit(list(METRICS))).alias("place", "metric"))
        .selectExpr(*SLICE_YEAR_KEYS, "place + 1 AS position", "metric", *month_exprs)
    )


def build_chart_series(performance: DataFrame) -> DataFrame:
    """Return the bar chart series of sales against objective, clamping negative monthly sales to 0."""
    sales = F.greatest("sales", F.lit(0)).alias("sales")
    return performance.select(*SLICE_YEAR_KEYS, "month_no", sales, "objective")


def rank_by_attainment(lines: DataFrame, objectives: DataFrame) -> DataFrame:
    """Rank each year's reps with a positive objective by attainment; ties share a `place`."""
    actuals = lines.selectExpr(
        "sales_rep",
        "year(rev_date) AS plan_year",
        "month(rev_date) AS plan_month",
        "sales_amount AS sales",
    )
    monthly_objectives = objectives.select(
        "sales_rep", "plan_year", "plan_month", "objective"
    )
    aggregates = totals("sales", "objective")
    is_objective_met = (F.col("objective") > 0) & (F.col("objective") <= F.col("sales"))
    yearly_totals = (
        filter_not_null(
            union_all([actuals, monthly_objectives]), "sales_rep", "plan_year"
        )
        .groupBy("plan_year", "sales_rep", "plan_month")
        .agg(*aggregates)
        .groupBy("plan_year", "sales_rep")
        .agg(*aggregates, F.count_if(is_objective_met).cast("int").alias("months_met"))
        .filter(F.col("objective") > 0)
        .withColumn("attainment", attainment("sales", "objective"))
    )
    ranked = rank_rows(
        materialize(yearly_totals, "attainment"),
        ["plan_year"],
        "attainment",
        "place",
        descending=True,
    )
    return ranked.select(
        "plan_year",
        "sales_rep",
        "sales",
        "objective",
        "attainment",
        "place",
        "months_met",
    )
