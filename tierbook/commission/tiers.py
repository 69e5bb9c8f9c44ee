"""Threshold tracking and tiered commission payouts.

A *group* is one rep, product line and commission year, across sources and offices. Its *crossing month* is
the first month that ends with year-to-date sales at or above its threshold. It then stays in tier 2 for the
rest of the year, regardless of later returns. Earlier months pay tier 1 only. The crossing month also pays
all year-to-date tier-2 differentials, and later months pay both tiers.

Lines are aggregated by month first, so each window processes at most twelve rows per group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierbook.functions.money import as_total, totals
from tierbook.functions.periods import make_period, period_month, period_year
from tierbook.operators.joins import salted_lookup_join, filter_not_null
from tierbook.operators.sizing import spread, estimate_task_count
from tierbook.operators.staging import materialize

GROUP_KEY = ("sales_rep", "line_key", "comm_year")

THRESHOLD_KEY = ("rep_key", "line_key", "comm_year")

# Maps each monthly total to the line-level column it sums.
_SUM_COLUMNS = {
    "sales": "sales_amount",
    "tier1": "tier1_amount",
    "tier2_diff": "tier2_diff",
}


@dataclass(frozen=True)
class MatchStrategy:
    """Rules for normalizing names in threshold join keys (`fold`) and deduplicating thresholds (`pick`)."""

    fold: Callable[[str], Column]
    pick: Callable[[str, str], Column]


CASE_INSENSITIVE = MatchStrategy(fold=F.lower, pick=F.min_by)
EXACT_LATEST = MatchStrategy(fold=F.col, pick=F.max_by)


def with_group_key(
    lines: DataFrame, strategy: MatchStrategy = CASE_INSENSITIVE
) -> DataFrame:
    """Add `line_key`, `comm_year` and `comm_month`."""
    return lines.withColumns(
        {
            "line_key": strategy.fold("product_line"),
            "comm_year": period_year("comm_period"),
            "comm_month": period_month("comm_period"),
        }
    )


def get_effective_thresholds(
    thresholds: DataFrame,
    strategy: MatchStrategy = CASE_INSENSITIVE,
    tasks: int | None = None,
) -> DataFrame:
    """Deduplicate to one nullable `threshold` per `rep_key`, `line_key` and `comm_year`.

    Set `tasks` to the partition count of the other side of the join, which keeps its partitioning only if
    the counts match.
    """
    keyed = thresholds.select(
        strategy.fold("sales_rep").alias("rep_key"),
        strategy.fold("product_line").alias("line_key"),
        F.col("plan_year").alias("comm_year"),
        "threshold",
        "threshold_id",
    )
    keyed = spread(keyed, tasks, *THRESHOLD_KEY) if tasks else keyed
    return keyed.groupBy(*THRESHOLD_KEY).agg(
        strategy.pick("threshold", "threshold_id").alias("threshold")
    )


def aggregate_monthly_totals(
    lines: DataFrame,
    strategy: MatchStrategy = CASE_INSENSITIVE,
    tasks: int | None = None,
) -> DataFrame:
    """Sum `sales` per group and commission month, plus `tier1` and `tier2_diff` if the lines are priced.

    `product_line` is the month's lexicographically smallest spelling. Only the first aggregation scans all
    lines, and it groups by stored columns. The single shuffle after it, into `tasks` partitions, is reused by
    the threshold join and the windows.
    """
    sum_columns = {
        name: column for name, column in _SUM_COLUMNS.items() if column in lines.columns
    }
    pre_aggregated = lines.groupBy("sales_rep", "product_line", "comm_period").agg(
        *[F.sum(column).alias(name) for name, column in sum_columns.items()]
    )
    return (
        with_group_key(pre_aggregated, strategy)
        .withColumn("rep_key", strategy.fold("sales_rep"))
        .transform(spread, tasks, *THRESHOLD_KEY)
        .groupBy("rep_key", *GROUP_KEY, "comm_month")
        .agg(F.min("product_line").alias("product_line"), *totals(*sum_columns))
    )


def _year_window() -> WindowSpec:
    return Window.partitionBy("rep_key", *GROUP_KEY).orderBy("comm_month")


def _year_to_date_window() -> WindowSpec:
    return _year_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_threshold_progress(
    monthly_totals: DataFrame, thresholds: DataFrame, has_lines: Column | bool = True
) -> DataFrame:
    """Add `threshold`, `cum_sales` and the group's `crossing_month` to the output of `aggregate_monthly_totals`.

    `thresholds` is the output of `get_effective_thresholds`. A group without a threshold never crosses, and
    only a month where `has_lines` is true can be the crossing month.
    """
    qualifying_month = F.when(
        (F.col("cum_sales") >= F.col("threshold")) & has_lines, F.col("comm_month")
    )
    full_year_window = _year_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        monthly_totals.join(thresholds, list(THRESHOLD_KEY), "left")
        .withColumn("cum_sales", as_total(F.sum("sales").over(_year_to_date_window())))
        .withColumn("crossing_month", F.min(qualifying_month).over(full_year_window))
    )


def apply_tier_rule(progress: DataFrame) -> DataFrame:
    """Add each month's `phase` and `payout` to priced rows from `with_threshold_progress`."""
    is_crossing = F.col("comm_month") == F.col("crossing_month")
    has_crossed = F.col("comm_month") > F.col("crossing_month")
    catch_up = F.sum("tier2_diff").over(_year_to_date_window())
    tier2_payout = F.when(is_crossing, catch_up).when(has_crossed, F.col("tier2_diff"))
    return progress.withColumns(
        {
            "phase": F.when(is_crossing, "crossing")
            .when(has_crossed, "tier2")
            .otherwise("tier1"),
            "payout": as_total(F.col("tier1") + as_total(tier2_payout)),
        }
    )


def compute_threshold_progress(
    lines: DataFrame, thresholds: DataFrame, strategy: MatchStrategy = CASE_INSENSITIVE
) -> DataFrame:
    """Compute each group's monthly threshold progress from stored lines and thresholds, skipping null reps."""
    tasks = estimate_task_count(lines, thresholds)
    monthly_totals = aggregate_monthly_totals(
        filter_not_null(lines, "sales_rep"), strategy, tasks
    )
    return with_threshold_progress(
        monthly_totals, get_effective_thresholds(thresholds, strategy, tasks)
    )


def compute_monthly_payouts(facts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Compute each group's payout for every commission month that has lines, excluding lines without a rep."""
    return apply_tier_rule(compute_threshold_progress(facts, thresholds))


def aggregate_by_group(progress: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate monthly rows to one per group, with `threshold`, `crossing_month` and any extra `aggregates`."""
    return progress.groupBy("rep_key", *GROUP_KEY, "threshold").agg(
        F.min("crossing_month").alias("crossing_month"), *aggregates
    )


def _find_threshold_crossings(
    lines: DataFrame, thresholds: DataFrame, strategy: MatchStrategy
) -> DataFrame:
    """Return the groups that cross their threshold, with the crossing month as `tier2_period`."""
    crossings = compute_threshold_progress(lines, thresholds, strategy).filter(
        "comm_month = crossing_month"
    )
    tier2_periods = crossings.select(
        *GROUP_KEY, make_period("comm_year", "crossing_month").alias("tier2_period")
    )
    return materialize(tier2_periods, "crossings")


def join_threshold_crossings(
    lines: DataFrame, crossings: DataFrame, strategy: MatchStrategy = CASE_INSENSITIVE
) -> DataFrame:
    """Add `tier2_period` like `with_tier2_period`, using stored crossings (e.g. from `build_threshold_notices`)."""
    has_crossed = F.col("comm_period") >= F.col("tier2_period")
    tier2_periods = crossings.select(*GROUP_KEY, "tier2_period")
    return salted_lookup_join(
        with_group_key(lines, strategy), tier2_periods, GROUP_KEY, where=has_crossed
    )


def with_tier2_period(
    lines: DataFrame, thresholds: DataFrame, strategy: MatchStrategy = CASE_INSENSITIVE
) -> DataFrame:
    """Add the group's crossing month as `tier2_period` to lines in or after that month.

    The value depends on lines from all sources, so it is computed on read and never stored.
    """
    return join_threshold_crossings(
        lines, _find_threshold_crossings(lines, thresholds, strategy), strategy
    )


def compute_line_payouts(facts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Compute line-level payouts, adding the `earned` amount and the `tier2_paid_in` period.

    Tier 1 is paid in the line's own period. The differential is paid in that period or the crossing month,
    whichever is later, and is not paid if the group never crosses its threshold.
    """
    lines = salted_lookup_join(
        with_group_key(filter_not_null(facts, "sales_rep")),
        _find_threshold_crossings(facts, thresholds, CASE_INSENSITIVE),
        GROUP_KEY,
    )
    meets_threshold = F.isnotnull("tier2_period")
    return lines.withColumns(
        {
            "tier2_paid_in": F.when(
                meets_threshold, F.greatest("comm_period", "tier2_period")
            ),
            "earned": as_total(
                F.col("tier1_amount")
                + F.when(meets_threshold, F.col("tier2_diff")).otherwise(0)
            ),
        }
    )


def build_threshold_notices(lines: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Build a notice for each group whose threshold is `missing` or `reached`, with the crossing month if any."""
    notice = F.when(F.isnull("threshold"), "missing").when(
        F.isnotnull("crossing_month"), "reached"
    )
    notices = aggregate_by_group(compute_threshold_progress(lines, thresholds)).select(
        *GROUP_KEY,
        notice.alias("notice"),
        "threshold",
        make_period("comm_year", "crossing_month").alias("tier2_period"),
    )
    return filter_not_null(notices, "notice")
