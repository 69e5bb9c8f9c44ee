"""Planning reports that managers use to maintain objectives and track upload status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierbook.functions.money import TOTAL_TYPE, total
from tierbook.functions.periods import MONTH_COLUMNS
from tierbook.operators.joins import lookup_join, union_all, filter_not_null
from tierbook.operators.ordered import number_rows, rank_rows
from tierbook.operators.reshape import sums_by_month, with_subtotals
from tierbook.portfolio.objectives import SUBTOTAL_LABEL


def objectives_by_line_and_rep(
    objectives: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Pivot objectives by month per year, product line and rep, with thresholds and product line subtotals.

    Product lines and reps are matched exactly. A month with no objective is null in rep rows and 0 in subtotal rows.
    """
    plan_keys = ["plan_year", "product_line", "sales_rep"]
    amount_columns = (*MONTH_COLUMNS, "annual_objective")
    by_rep = objectives.groupBy(*plan_keys).agg(
        *sums_by_month("plan_month", "objective"),
        total("objective").alias("annual_objective"),
    )
    report = with_subtotals(
        by_rep,
        plan_keys[:2],
        "sales_rep",
        *[F.sum(name).cast(TOTAL_TYPE).alias(name) for name in amount_columns],
    )
    first_thresholds = thresholds.groupBy(*plan_keys).agg(
        F.min_by("threshold", "threshold_id").alias("threshold")
    )
    sort_order = [
        F.asc_nulls_last("product_line"),
        "is_subtotal",
        F.asc_nulls_last("sales_rep"),
    ]
    is_subtotal = F.col("is_subtotal")
    return number_rows(
        lookup_join(report, first_thresholds, plan_keys), ["plan_year"], sort_order
    ).select(
        "plan_year",
        "position",
        "product_line",
        F.when(is_subtotal, SUBTOTAL_LABEL)
        .otherwise(F.col("sales_rep"))
        .alias("sales_rep"),
        "is_subtotal",
        "threshold",
        *[
            F.coalesce(name, F.when(is_subtotal, 0)).alias(name)
            for name in amount_columns
        ],
    )


def normalize_upload_status(status: DataFrame) -> DataFrame:
    """Fill nulls in the manually maintained monthly upload flags with false and add a `position` by product line."""
    ranked = rank_rows(
        status.fillna(False, list(MONTH_COLUMNS)), [], "product_line", "position"
    )
    return ranked.select(F.col("position").cast("int"), "product_line", *MONTH_COLUMNS)


def find_status_mismatches(status: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each product line's months that are flagged as uploaded (`ticked`) but have no lines, or vice versa.

    The flags have no year, so they are assumed to refer to the latest revenue year.
    """
    line_key = F.lower("product_line").alias("line_key")
    latest_year = lines.agg(F.year(F.max("rev_date"))).scalar()
    loaded = lines.filter(F.year("rev_date") == latest_year).select(
        line_key, F.month("rev_date").alias("month_no")
    )
    monthly_flags = filter_not_null(status, "product_line").select(
        line_key, F.posexplode(F.array(*MONTH_COLUMNS)).alias("place", "tick")
    )
    flagged = monthly_flags.filter("tick").selectExpr(
        "line_key", "place + 1 AS month_no", "tick"
    )
    return (
        union_all([loaded, flagged])
        .groupBy("line_key", "month_no")
        .agg(
            (F.count("tick") > 0).alias("ticked"),
            F.count_if(F.isnull("tick")).alias("line_count"),
        )
        .filter(F.col("ticked") != (F.col("line_count") > 0))
    )
