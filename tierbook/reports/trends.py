"""Sales trend, commission lag and payment aging reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierbook.functions.money import as_total, share_of_total, total, totals
from tierbook.functions.periods import (
    month_index_to_period,
    month_index_to_year,
    date_to_month_index,
    period_to_month_index,
)
from tierbook.operators.joins import filter_not_null

# Inclusive upper bound, in days, of each payment aging bucket; anything older is "91+".
AGING_BUCKETS = {"early": -1, "0-30": 30, "31-60": 60, "61-90": 90}


def compute_rep_sales_trend(lines: DataFrame) -> DataFrame:
    """Compute monthly sales per rep from their first sales month to the agency's latest, filling gaps with zero."""
    monthly = (
        filter_not_null(lines, "sales_rep", "rev_date")
        .groupBy("sales_rep", date_to_month_index("rev_date").alias("sold_in"))
        .agg(F.sum("sales_amount").alias("sold"))
    )
    next_sale_month = F.lead("sold_in").over(
        Window.partitionBy("sales_rep").orderBy("sold_in")
    )
    rep_window = Window.partitionBy("sales_rep").orderBy("month")
    ytd_window = Window.partitionBy("sales_rep", month_index_to_year("month")).orderBy(
        "month"
    )
    return (
        monthly.withColumn("next_sale", next_sale_month)
        .withColumn(
            "until",
            F.coalesce(F.col("next_sale") - 1, monthly.agg(F.max("sold_in")).scalar()),
        )
        .withColumn("month", F.explode(F.sequence("sold_in", "until")))
        .withColumn(
            "sales", as_total(F.when(F.col("month") == F.col("sold_in"), F.col("sold")))
        )
        .select(
            "sales_rep",
            month_index_to_period("month").alias("rev_period"),
            "sales",
            as_total(F.sum("sales").over(ytd_window)).alias("ytd_sales"),
            as_total(F.sum("sales").over(rep_window.rowsBetween(-11, 0))).alias(
                "trailing_sales"
            ),
            F.lag("sales", 12).over(rep_window).alias("prior_sales"),
        )
        .withColumn("growth", share_of_total("sales", "prior_sales") - 1)
    )


def compute_lag_distribution(lines: DataFrame) -> DataFrame:
    """Compute the distribution of revenue by commission lag in months, per source and revenue month."""
    month_window = Window.partitionBy("source", "month")
    cumulative_window = month_window.orderBy("lag_months")
    return (
        filter_not_null(lines, "rev_date")
        .groupBy(
            "source", date_to_month_index("rev_date").alias("month"), "comm_period"
        )
        .agg(F.count("*").alias("line_count"), total("revenue_amount").alias("revenue"))
        .withColumn("lag_months", period_to_month_index("comm_period") - F.col("month"))
        .select(
            "source",
            month_index_to_period("month").alias("rev_period"),
            "lag_months",
            "line_count",
            "revenue",
            as_total(F.sum("revenue").over(cumulative_window)).alias("cum_revenue"),
            (
                F.sum("line_count").over(cumulative_window)
                / F.sum("line_count").over(month_window)
            ).alias("line_share"),
        )
    )


def compute_payment_aging(payments: DataFrame) -> DataFrame:
    """Aggregate payments against dated invoices by client and aging bucket, including the unpaid balance."""
    age_days = F.datediff("rev_date", "invoice_date")
    bucket = F.coalesce(
        *[
            F.when(age_days <= max_days, name)
            for name, max_days in AGING_BUCKETS.items()
        ],
        F.lit("91+"),
    )
    return (
        filter_not_null(payments, "client_name", "rev_date", "invoice_date")
        .groupBy("client_name", bucket.alias("bucket"))
        .agg(
            F.count("*").alias("payment_count"),
            *totals("invoiced", "paid"),
            as_total(total("invoiced") - total("paid")).alias("unpaid"),
            F.avg(age_days).alias("mean_days"),
        )
    )
