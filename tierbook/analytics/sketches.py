"""Approximate aggregations using mergeable sketches. The lines are scanned once and only the sketches are shuffled."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierbook.functions.periods import month_index_to_period, date_to_month_index
from tierbook.functions.text import name_key
from tierbook.operators.joins import filter_not_null

# 2 ** 14 HyperLogLog buckets give a standard error of 0.8%.
_DISTINCT_PRECISION = 14

# A quantile's rank error is at most the line count divided by this value.
_QUANTILE_ACCURACY = 5_000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_active_customers(lines_df: DataFrame) -> DataFrame:
    """Estimate distinct buying customers per product line, for each revenue month and its trailing twelve months."""
    sales_df = lines_df.filter(F.col("sales_amount") > 0).withColumn(
        "name", name_key("customer")
    )
    monthly_sketches_df = (
        filter_not_null(sales_df, "rev_date", "name")
        .groupBy(
            F.lower("product_line").alias("line_key"),
            date_to_month_index("rev_date").alias("month"),
        )
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("name", _DISTINCT_PRECISION).alias("customers"),
        )
    )
    is_reporting_month = F.col("month") == F.col("reported")
    counts_df = (
        monthly_sketches_df.withColumn(
            "reported", F.explode(F.sequence("month", F.col("month") + 11))
        )
        .groupBy("line_key", month_index_to_period("reported").alias("rev_period"))
        .agg(
            F.sum(F.when(is_reporting_month, F.col("lines"))).alias("line_count"),
            F.sum(F.when(is_reporting_month, F.hll_sketch_estimate("customers"))).alias(
                "month_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "trailing_customers"
            ),
        )
    )
    return filter_not_null(counts_df, "line_count")


def estimate_sale_quantiles(lines_df: DataFrame) -> DataFrame:
    """Return the min, max and approximate `QUANTILES` of the sales amount per product line and revenue year."""
    approx_quantiles = F.percentile_approx(
        "sales_amount", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_not_null(lines_df, "rev_date", "sales_amount")
        .groupBy(
            F.lower("product_line").alias("line_key"),
            F.year("rev_date").alias("rev_year"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.min("sales_amount").alias("min_sale"),
            *[
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
            F.max("sales_amount").alias("max_sale"),
        )
    )


def find_frequent_customers(lines_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return customers with at least `min_share` of a source's lines; false positives have at least 80% of that share.

    A frequent-items sketch with n counters has an error of at most 3.5 / n of the line count. The sketch is sized
    to keep this error below 10% of `min_share`, and the estimates are filtered at 90% of `min_share`.
    """
    max_items_tracked = math.ceil(36 / min_share)
    k = math.ceil(1.25 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("name"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        filter_not_null(lines_df.withColumn("name", name_key("customer")), "name")
        .groupBy("source")
        .agg(top_k.alias("top"), F.count("*").alias("source_lines"))
        .select(
            "source",
            F.inline("top").alias("customer_name", "estimated_lines"),
            "source_lines",
        )
        .filter(F.col("estimated_lines") >= F.col("source_lines") * min_share * 0.9)
    )
