"""Two legacy methods for computing tier 2 start periods and payouts. Kept for comparison; no report uses them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierbook.commission.tiers import GROUP_KEY, aggregate_by_group
from tierbook.functions.money import as_total, total
from tierbook.functions.periods import period_year
from tierbook.operators.joins import lookup_join, salted_lookup_join
from tierbook.operators.staging import materialize


def compute_non_retroactive_payouts(payouts_df: DataFrame) -> DataFrame:
    """Compute each group's annual payout and shortfall if only the crossing month's tier 2 differential were paid."""
    legacy_payout = total("tier1") + total(
        "tier2_diff", where=F.col("phase") == "crossing"
    )
    return aggregate_by_group(
        payouts_df,
        as_total(legacy_payout).alias("stamp_payout"),
        total("payout").alias("payout"),
    ).select(
        *GROUP_KEY,
        "stamp_payout",
        "payout",
        as_total(F.col("payout") - F.col("stamp_payout")).alias("shortfall"),
    )


def compute_provisional_tier2_periods(
    lines_df: DataFrame, thresholds_df: DataFrame, source: str
) -> DataFrame:
    """Compute tier 2 start periods for the lines of `source` from revenue instead of sales, matching names exactly.

    `prior_revenue` is the revenue across all sources for the line's rep, product line and revenue year, up to
    the highest month number in `source`. A line `qualifies` if `prior_revenue` plus its own revenue reaches the
    threshold. The earliest qualifying period is assigned to all lines of that rep, product line and commission year.
    """
    plan_keys = ["sales_rep", "product_line", "plan_year"]
    lines_df = lines_df.withColumns(
        {"plan_year": F.year("rev_date"), "comm_year": period_year("comm_period")}
    )
    source_lines_df = lines_df.filter(F.col("source") == source)
    max_month = source_lines_df.agg(F.max(F.month("rev_date"))).scalar()
    prior_revenue_df = (
        lines_df.filter(F.month("rev_date") <= max_month)
        .groupBy(*plan_keys)
        .agg(F.sum("revenue_amount").alias("prior_revenue"))
        .join(
            thresholds_df.groupBy(*plan_keys).agg(
                F.min_by("threshold", "threshold_id").alias("threshold")
            ),
            plan_keys,
            "left",
        )
    )
    meets_threshold = F.col("prior_revenue") + F.col("revenue_amount") >= F.col(
        "threshold"
    )
    flagged_df = salted_lookup_join(
        source_lines_df, materialize(prior_revenue_df, "prior-revenue"), plan_keys
    ).withColumn("qualifies", F.coalesce(meets_threshold, F.lit(False)))
    group_keys = ["sales_rep", "product_line", "comm_year"]
    earliest_periods_df = (
        flagged_df.filter("qualifies")
        .groupBy(*group_keys)
        .agg(F.min("comm_period").alias("provisional_period"))
    )
    return lookup_join(flagged_df, earliest_periods_df, group_keys).select(
        "line_id", "prior_revenue", "qualifies", "provisional_period"
    )
