"""Audits of the stored lines for incorrect, duplicate or missing commission payments."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierbook.commission.tiers import GROUP_KEY, with_group_key
from tierbook.functions.money import TOTAL_TYPE, totals
from tierbook.functions.periods import (
    month_index_to_period,
    date_to_month_index,
    period_to_month_index,
    period_year,
)
from tierbook.functions.text import collapsed
from tierbook.operators.joins import (
    all_of,
    lookup_join,
    salted_lookup_join,
    filter_not_null,
)
from tierbook.operators.similarity import find_fuzzy_matches
from tierbook.operators.staging import materialize

# For these sources, agency revenue is not a percentage of the sales amount.
SOURCES_WITHOUT_STATED_RATE = ("ledger", "payment")

ROUNDING_TOLERANCE = Decimal("0.01")

# Deduplication key: lines that match on all of these columns represent the same sale.
SALE_KEY = "office_id source customer_key invoice_no item_code rev_date sales_rep sales_amount revenue_amount".split()


def find_commission_mismatches(lines_df: DataFrame) -> DataFrame:
    """Return lines where the vendor's payment differs from sales amount times stated rate by more than a cent."""
    expected_revenue = (F.col("sales_amount") * F.col("stated_rate")).cast(TOTAL_TYPE)
    return (
        lines_df.filter(~F.col("source").isin(*SOURCES_WITHOUT_STATED_RATE))
        .select(
            "line_id",
            "source",
            "comm_period",
            "revenue_amount",
            expected_revenue.alias("expected_revenue"),
        )
        .withColumn(
            "difference",
            (F.col("revenue_amount") - F.col("expected_revenue")).cast(TOTAL_TYPE),
        )
        .filter(F.abs("difference") > ROUNDING_TOLERANCE)
    )


def find_duplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Return each duplicate line with the ID of the sale's first occurrence, by commission period and then line ID."""
    # Use a single numeric sort key, because a struct would force a sort aggregation instead of a hash aggregation.
    lines_df = lines_df.withColumn("month", period_to_month_index("comm_period"))
    sort_key = F.col("month") * Decimal(2**64) + F.col("line_id")
    duplicates_df = (
        lines_df.groupBy(*SALE_KEY)
        .agg(
            F.min_by("line_id", sort_key).alias("first_line_id"),
            F.min("month").alias("first_month"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    is_duplicate = F.col("line_id") != F.col("first_line_id")
    is_later_period = (F.col("month") != F.col("first_month")).alias("later_period")
    duplicates_df = materialize(duplicates_df, "repeated-sales")
    return salted_lookup_join(
        lines_df, duplicates_df, SALE_KEY, "inner", match_nulls=True, where=is_duplicate
    ).select("line_id", "first_line_id", "copies", is_later_period, "revenue_amount")


def match_returns_to_sales(lines_df: DataFrame) -> DataFrame:
    """Match each return to the latest sale of the same item to the same customer, preferring an equal amount.

    This runs two as-of joins in one pass: one on item and amount, and one on item alone. Sales are pre-aggregated
    to one candidate per day and combined with the return dates, so a window partition holds at most one row per
    calendar day regardless of how many lines a customer has.
    """
    item_keys = ["source", "customer_key", "item_code"]
    daily_keys = [*item_keys, "amount", "rev_date"]
    lines_df = lines_df.select(
        "line_id", *item_keys, "rev_date", "sales_rep", "sales_amount", "comm_period"
    )
    is_sale = F.col("sales_amount") > 0
    is_return = F.col("sales_amount") < 0
    returned_items_df = lines_df.filter(is_return).select(*item_keys).distinct()
    sale_struct = F.struct("line_id", "rev_date", "sales_rep", "comm_period")
    latest_sales_df = (
        salted_lookup_join(
            filter_not_null(lines_df, "rev_date").filter(is_sale | is_return),
            returned_items_df,
            item_keys,
            "left_semi",
        )
        .withColumn("amount", F.explode(F.array(F.abs("sales_amount"), F.lit(None))))
        .groupBy(*daily_keys)
        .agg(
            F.max(F.when(is_sale, sale_struct)).alias("sale"),
            F.bool_or(is_return).alias("has_return"),
        )
        .withColumn(
            "sale",
            F.last("sale", True).over(
                Window.partitionBy(*item_keys, "amount").orderBy("rev_date")
            ),
        )
        .filter(F.col("has_return") & F.isnotnull("sale"))
    )
    latest_sales_df = materialize(latest_sales_df, "latest-sales")
    exact_match_df = filter_not_null(latest_sales_df, "amount").select(
        *daily_keys, F.col("sale").alias("exact_sale")
    )
    fallback_df = latest_sales_df.filter(F.isnull("amount")).select(
        *item_keys, "rev_date", "sale"
    )
    returns_df = lines_df.filter(is_return).withColumn("amount", F.abs("sales_amount"))
    matched_df = lookup_join(
        lookup_join(returns_df, exact_match_df, daily_keys),
        fallback_df,
        [*item_keys, "rev_date"],
    )
    return matched_df.withColumn("sale", F.coalesce("exact_sale", "sale")).select(
        "line_id",
        F.col("sale.line_id").alias("sale_line_id"),
        F.datediff("rev_date", "sale.rev_date").alias("days_between"),
        F.when(
            F.isnotnull("sale"), F.col("sales_rep").eqNullSafe(F.col("sale.sales_rep"))
        ).alias("same_rep"),
        (period_year("comm_period") == period_year("sale.comm_period")).alias(
            "same_year"
        ),
    )


def find_incomplete_setups(
    lines_df: DataFrame,
    rates_df: DataFrame,
    thresholds_df: DataFrame,
    objectives_df: DataFrame,
) -> DataFrame:
    """Return groups with sales that don't have exactly one rate, one threshold and twelve months of objectives."""
    line_year_cols = (
        F.lower("product_line").alias("line_key"),
        F.col("plan_year").alias("comm_year"),
    )
    group_totals_df = (
        with_group_key(filter_not_null(lines_df, "sales_rep"))
        .groupBy(*GROUP_KEY)
        .agg(*totals(sales="sales_amount", revenue="revenue_amount"))
    )
    objective_months_df = objectives_df.groupBy("sales_rep", *line_year_cols).agg(
        F.size(F.collect_set("plan_month")).alias("objective_months")
    )
    threshold_counts_df = (
        filter_not_null(thresholds_df, "threshold")
        .groupBy(F.lower("sales_rep").alias("rep_key"), *line_year_cols)
        .agg(F.count("*").alias("threshold_rows"))
    )
    expected_counts = {"rate_rows": 1, "threshold_rows": 1, "objective_months": 12}
    return (
        group_totals_df.join(objective_months_df, list(GROUP_KEY), "left")
        .join(
            rates_df.groupBy("sales_rep").agg(F.count("*").alias("rate_rows")),
            "sales_rep",
            "left",
        )
        .withColumn("rep_key", F.lower("sales_rep"))
        .join(threshold_counts_df, ["rep_key", "line_key", "comm_year"], "left")
        .fillna(0, list(expected_counts))
        .filter(
            ~all_of(F.col(name) == count for name, count in expected_counts.items())
        )
        .select(*GROUP_KEY, *expected_counts, "sales", "revenue")
    )


def find_missing_months(lines_df: DataFrame) -> DataFrame:
    """Return gaps in the revenue months of each office and source, from its first month to the agency's latest."""
    loaded_months_df = filter_not_null(lines_df, "rev_date").select(
        "office_id", "source", date_to_month_index("rev_date").alias("month")
    )
    loaded_months_df = loaded_months_df.distinct()
    next_loaded_month = F.lead("month").over(
        Window.partitionBy("office_id", "source").orderBy("month")
    )
    return (
        loaded_months_df.withColumn("next_loaded", next_loaded_month)
        .withColumn(
            "until",
            F.coalesce(
                F.col("next_loaded") - 1, loaded_months_df.agg(F.max("month")).scalar()
            ),
        )
        .filter(F.col("until") > F.col("month"))
        .select(
            "office_id",
            "source",
            month_index_to_period(F.col("month") + 1).alias("first_month"),
            month_index_to_period("until").alias("last_month"),
            (F.col("until") - F.col("month")).alias("month_count"),
            F.isnull("next_loaded").alias("is_open"),
        )
    )


def fuzzy_match_reps(unknown_reps_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Match each unknown rep to the closest name in `rates_df` within edit distance 2, normalizing case and spacing."""
    normalized_name = F.lower(collapsed("sales_rep"))
    unknown_names_df = materialize(
        unknown_reps_df.select(
            F.col("sales_rep").alias("unknown_name"), normalized_name.alias("query")
        ).distinct(),
        "unknown-names",
    )
    known_names_df = (
        rates_df.select("sales_rep")
        .distinct()
        .groupBy(normalized_name.alias("known"))
        .agg(F.min("sales_rep").alias("spelling"), F.count("*").alias("spellings"))
    )
    best_matches_df = (
        lookup_join(
            find_fuzzy_matches(unknown_names_df, known_names_df),
            known_names_df,
            "known",
        )
        .groupBy("query", "distance")
        .agg(
            F.min("spelling").alias("suggested_rep"),
            F.sum("spellings").alias("tied_names"),
        )
        .groupBy("query")
        .agg(F.min(F.struct("distance", "suggested_rep", "tied_names")).alias("best"))
    )
    return lookup_join(unknown_names_df, best_matches_df, "query").select(
        "unknown_name",
        "best.suggested_rep",
        "best.distance",
        F.zeroifnull("best.tied_names").alias("tied_names"),
    )
