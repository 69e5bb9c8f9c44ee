"""Point-in-time amounts due for each month-end pay run, based only on the lines saved by then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierbook.commission.tiers import (
    GROUP_KEY,
    THRESHOLD_KEY,
    get_effective_thresholds,
    with_group_key,
)
from tierbook.functions.money import as_total, total, totals
from tierbook.functions.periods import make_period, date_to_period
from tierbook.operators.joins import filter_not_null
from tierbook.operators.sizing import spread, estimate_task_count

_MONTHS = range(1, 13)
_SECONDS_PER_DAY = 86_400


def compute_pay_runs(facts_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Compute cumulative `earned` and incremental `due` amounts for each group and UTC month in which lines were saved.

    A group that has crossed its threshold earns all of its tier 2 differentials, regardless of the crossing month.
    Each run therefore needs only running aggregates: the amounts for both tiers, year-to-date sales for each commission
    month, and a bitmask of the months that have lines. The lines are scanned once, regardless of the number of runs.
    """
    saved_date_utc = F.date_from_unix_date(
        F.floor(F.unix_seconds("saved_at") / _SECONDS_PER_DAY).cast("int")
    )
    period_totals_df = (
        filter_not_null(facts_df, "sales_rep")
        .groupBy(
            "sales_rep",
            "product_line",
            "comm_period",
            F.trunc(saved_date_utc, "month").alias("run"),
        )
        .agg(
            F.count("*").alias("lines"),
            *totals("sales_amount", "tier1_amount", "tier2_diff"),
        )
    )
    num_tasks = estimate_task_count(facts_df, thresholds_df)
    run_totals_df = (
        with_group_key(period_totals_df)
        .withColumn("rep_key", F.lower("sales_rep"))
        .transform(spread, num_tasks, *THRESHOLD_KEY)
        .groupBy("rep_key", *GROUP_KEY, "run")
        .agg(
            F.sum("lines").alias("new_lines"),
            F.bit_or(F.expr("shiftleft(1, comm_month)")).alias("months"),
            *totals("tier1_amount", "tier2_diff"),
            *[
                total("sales_amount", where=F.col("comm_month") <= month).alias(
                    f"to_{month}"
                )
                for month in _MONTHS
            ],
        )
    )
    run_window = Window.partitionBy("rep_key", *GROUP_KEY).orderBy("run")
    has_lines = {
        month: F.getbit(F.bit_or("months").over(run_window), F.lit(month)) == 1
        for month in _MONTHS
    }
    meets_threshold = {
        month: F.sum(f"to_{month}").over(run_window) >= F.col("threshold")
        for month in _MONTHS
    }
    qualifying_months = [
        F.when(has_lines[month] & meets_threshold[month], month) for month in _MONTHS
    ]
    cumulative_tier2 = F.when(
        F.isnotnull("crossing_month"), F.sum("tier2_diff").over(run_window)
    )
    return (
        run_totals_df.join(
            get_effective_thresholds(thresholds_df, tasks=num_tasks),
            list(THRESHOLD_KEY),
            "left",
        )
        .withColumn("crossing_month", F.coalesce(*qualifying_months))
        .withColumn(
            "earned",
            as_total(
                as_total(F.sum("tier1_amount").over(run_window))
                + as_total(cumulative_tier2)
            ),
        )
        .select(
            *GROUP_KEY,
            date_to_period("run").alias("run_month"),
            "new_lines",
            make_period("comm_year", "crossing_month").alias("crossing_period"),
            "earned",
            as_total(
                F.col("earned") - as_total(F.lag("earned").over(run_window))
            ).alias("due"),
        )
    )
