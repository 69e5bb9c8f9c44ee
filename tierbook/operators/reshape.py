"""Pivots, subtotals and gap filling for monthly reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.functions.periods import MONTH_COLUMNS, explode_months


def sums_by_month(month_col: str, amount_col: str) -> list[Column]:
    """Build aggregates `january` to `december` that sum `amount_col` by month number. Empty months are null."""
    return [
        F.expr(
            f"sum(if({month_col} = {month_number}, {amount_col}, NULL)) AS {month_name}"
        )
        for month_number, month_name in enumerate(MONTH_COLUMNS, start=1)
    ]


def with_subtotals(
    df: DataFrame, keys: Sequence[str], detail_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by `keys` and `detail_col`, adding a subtotal row per `keys` flagged with `is_subtotal`.

    Unlike a rollup, this needs no shuffle if `df` is already partitioned by `keys`.
    """
    return (
        df.withColumn("is_subtotal", F.explode(F.lit([False, True])))
        .withColumn(detail_col, F.when(~F.col("is_subtotal"), F.col(detail_col)))
        .groupBy(*keys, detail_col, "is_subtotal")
        .agg(*aggregates)
    )


def collect_months_to_map(
    df: DataFrame, keys: Sequence[str], month_col: str, amount_cols: Sequence[str]
) -> DataFrame:
    """Collect up to twelve rows per `keys` into a `months` map from month number to a struct of `amount_cols`."""
    entries = F.collect_list(F.struct(month_col, F.struct(*amount_cols)))
    return df.groupBy(*keys).agg(F.map_from_entries(entries).alias("months"))


def fill_missing_months(
    df: DataFrame, keys: Sequence[str], month_col: str, amount_cols: Sequence[str]
) -> DataFrame:
    """Return twelve monthly rows per `keys`, filling missing `amount_cols` with 0.

    `df` must have at most one row per `keys` and `month_col`.
    """
    return (
        collect_months_to_map(df, keys, month_col, amount_cols)
        .withColumn(month_col, explode_months())
        .selectExpr(
            *keys,
            month_col,
            *[
                f"coalesce(months[{month_col}].{name}, 0) AS {name}"
                for name in amount_cols
            ],
        )
    )
