"""Commission reports by product line and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierbook.commission.tiers import aggregate_by_group
from tierbook.functions.money import TOTAL_TYPE, totals
from tierbook.functions.periods import MONTH_COLUMNS
from tierbook.operators.reshape import sums_by_month, with_subtotals

SUBTOTAL_LABEL = "Sub-total"


def _yearly_payout_aggregates() -> list[Column]:
    """Return aggregates for a product line's display name (lexicographic minimum), monthly payouts and yearly total."""
    display_name = F.min("product_line").alias("product_line")
    return [
        display_name,
        *sums_by_month("comm_month", "payout"),
        F.sum("payout").alias("total"),
    ]


def _number_rows_with_subtotal(
    line_totals: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Number the product lines by name within each `keys` group, with a subtotal row last."""
    grid = with_subtotals(
        line_totals,
        keys,
        "product_line",
        *extra_aggregates,
        *totals(*MONTH_COLUMNS, "total"),
    )
    return grid.select(
        *keys,
        F.row_number()
        .over(Window.partitionBy(*keys).orderBy("is_subtotal", "product_line"))
        .alias("position"),
        F.when(F.col("is_subtotal"), SUBTOTAL_LABEL)
        .otherwise(F.col("product_line"))
        .alias("product_line"),
        *grid.drop(*keys, "product_line").columns,
    )


def build_agency_report(payouts: DataFrame) -> DataFrame:
    """Report monthly payouts by year and product line, summed across reps."""
    monthly_totals = payouts.groupBy(
        "comm_year", "line_key", "product_line", "comm_month"
    ).agg(*totals("payout"))
    line_totals = (
        monthly_totals.repartition("comm_year")
        .groupBy("comm_year", "line_key")
        .agg(*_yearly_payout_aggregates())
    )
    return _number_rows_with_subtotal(line_totals, ["comm_year"])


def build_rep_reports(payouts: DataFrame) -> DataFrame:
    """Report each rep's monthly payouts and thresholds by year and product line."""
    rep_year_keys = ["sales_rep", "comm_year"]
    line_totals = aggregate_by_group(payouts, *_yearly_payout_aggregates()).repartition(
        *rep_year_keys
    )
    return _number_rows_with_subtotal(
        line_totals,
        rep_year_keys,
        F.sum("threshold").cast(TOTAL_TYPE).alias("threshold"),
    )


def build_reports_by_keys(
    payouts: DataFrame, keys: Sequence[str], is_one_rep: Column
) -> DataFrame:
    """Build a report per combination of `keys`, which must determine the year. Single-rep reports include thresholds."""
    threshold = F.min(F.when(is_one_rep, F.col("threshold"))).alias("threshold")
    line_totals = (
        payouts.groupBy(*keys, "line_key")
        .agg(threshold, *_yearly_payout_aggregates())
        .repartition(*keys)
    )
    return _number_rows_with_subtotal(
        line_totals, keys, F.sum("threshold").cast(TOTAL_TYPE).alias("threshold")
    )
