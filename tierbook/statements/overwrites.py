"""Detect uploads that would overwrite stored months and therefore require confirmation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierbook.functions.money import total
from tierbook.functions.periods import date_to_period
from tierbook.operators.joins import lookup_join, union_all, filter_not_null
from tierbook.operators.staging import materialize
from tierbook.statements.sheets import upload_sort_key

_OFFICE_MONTH_KEYS = ("office_id", "source", "rev_month")


def with_revenue_month(lines: DataFrame) -> DataFrame:
    """Drop lines with a null `rev_date` and add `rev_month`, the first day of the revenue month."""
    return filter_not_null(lines, "rev_date").withColumn(
        "rev_month", F.trunc("rev_date", "month")
    )


def find_overwritten_months(lines: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Return each upload's revenue months that already have `stored_lines` for the same office and source."""
    stored_totals = (
        with_revenue_month(stored_lines)
        .groupBy(*_OFFICE_MONTH_KEYS)
        .agg(
            F.count("*").alias("stored_lines"),
            total("sales_amount").alias("stored_sales"),
        )
    )
    new_totals = (
        with_revenue_month(lines)
        .groupBy("upload_id", *_OFFICE_MONTH_KEYS)
        .agg(F.count("*").alias("new_lines"), total("sales_amount").alias("new_sales"))
    )
    return lookup_join(new_totals, stored_totals, _OFFICE_MONTH_KEYS, "inner").select(
        "upload_id",
        date_to_period("rev_month").alias("rev_period"),
        "stored_lines",
        "stored_sales",
        "new_lines",
        "new_sales",
    )


def get_upload_months(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return each upload's distinct revenue months, with its sort key (`turn`) and `confirmed` flag."""
    dated_lines = with_revenue_month(filter_not_null(lines, "source"))
    upload_months = dated_lines.select(
        "upload_id", upload_sort_key().alias("turn"), *_OFFICE_MONTH_KEYS
    ).distinct()
    return upload_months.join(uploads.select("upload_id", "confirmed"), "upload_id")


def find_unconfirmed_overwrites(
    upload_months: DataFrame, stored_months: DataFrame
) -> DataFrame:
    """Return the unconfirmed `upload_months` that already have stored lines."""
    return lookup_join(
        upload_months.filter("NOT confirmed"),
        stored_months.select(*_OFFICE_MONTH_KEYS).distinct(),
        _OFFICE_MONTH_KEYS,
        "semi",
    )


def find_intra_batch_overwrites(upload_months: DataFrame) -> DataFrame:
    """Return the unconfirmed `upload_months` that would overwrite an earlier upload in the same batch.

    An unconfirmed upload writes its months only if it is not itself rejected. Each iteration resolves at least the
    first pending upload per office and source, and each accepted upload occupies a month, so few iterations are needed.
    """
    upload_months = upload_months.withColumn("is_saved", F.col("confirmed"))
    conflict_dfs = []
    upload_window = Window.partitionBy("upload_id")
    while True:
        first_uploads = upload_months.groupBy(*_OFFICE_MONTH_KEYS).agg(
            F.min("turn").alias("first"),
            F.min(F.when(F.col("is_saved"), F.col("turn"))).alias("first_saved"),
        )
        is_overwrite = F.expr("NOT is_saved AND coalesce(first_saved < turn, false)")
        flagged_months = lookup_join(
            upload_months, first_uploads, _OFFICE_MONTH_KEYS
        ).withColumns(
            {
                "overwrites": is_overwrite,
                "is_refused": F.bool_or(is_overwrite).over(upload_window),
                "is_saved": F.bool_and(F.expr("is_saved OR first = turn")).over(
                    upload_window
                ),
            }
        )
        flagged_months = materialize(
            flagged_months.drop("first", "first_saved"), "month-claims"
        )
        conflict_dfs.append(flagged_months.filter("overwrites"))
        upload_months = flagged_months.filter("NOT is_refused")
        if upload_months.filter("NOT is_saved").isEmpty():
            return union_all(conflict_dfs)
