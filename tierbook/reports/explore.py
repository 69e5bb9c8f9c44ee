"""Facts for ad hoc analysis, with row-level filtering per user.

Users with the `user` permission see only their own rep's lines, users without a permission see nothing, and
all others see everything. This filtering is no substitute for storage-level access control.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierbook.functions.money import total, totals
from tierbook.functions.periods import period_year
from tierbook.functions.text import clean_text
from tierbook.operators.joins import lookup_join


def get_access_grants(access: DataFrame) -> DataFrame:
    """Return the users with either full access (`sees_all`) or access to a single `sales_rep`."""
    has_full_access = F.lower("permission") != "user"
    return access.select(
        "user_id",
        has_full_access.alias("sees_all"),
        F.when(~has_full_access, F.col("sales_rep")).alias("sales_rep"),
    ).filter(F.col("sees_all") | F.isnotnull("sales_rep"))


def filter_visible_facts(
    facts: DataFrame, access: DataFrame, user_id: int
) -> DataFrame:
    """Return the rows visible to a user. The grant is collected first to enable predicate pushdown."""
    grant = get_access_grants(access).filter(F.col("user_id") == user_id).first()
    if grant is None:
        return facts.limit(0)
    return (
        facts if grant.sees_all else facts.filter(F.col("sales_rep") == grant.sales_rep)
    )


def totals_by_user(facts: DataFrame, access: DataFrame) -> DataFrame:
    """Return each user's totals per commission year. Facts are aggregated per rep and overall before joining users."""
    yearly_totals = (
        facts.withColumn("comm_year", period_year("comm_period"))
        .groupingSets(
            [["comm_year", "sales_rep"], ["comm_year"]], "comm_year", "sales_rep"
        )
        .agg(
            (F.grouping("sales_rep") == 1).alias("sees_all"),
            F.count("*").alias("line_count"),
            *totals(
                sales="sales_amount", revenue="revenue_amount", tier1="tier1_amount"
            ),
        )
    )
    return lookup_join(
        get_access_grants(access),
        yearly_totals,
        ["sees_all", "sales_rep"],
        "inner",
        match_nulls=True,
    ).select(
        "user_id", "comm_year", "sees_all", "line_count", "sales", "revenue", "tier1"
    )


def validate_user_accounts(access: DataFrame, rates: DataFrame) -> DataFrame:
    """Return one row per user and `problem` that prevents sign-in or causes incorrect access.

    An unknown permission is the most serious, because any permission other than `user` grants full access.
    """
    accounts = access.withColumn("address", F.lower(clean_text("email")))
    duplicate_emails = (
        accounts.groupBy("address")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    known_reps = rates.select("sales_rep", F.lit(True).alias("has_rates")).distinct()
    permission = F.lower("permission")
    checks = {
        "no_email": F.isnull("address"),
        "shared_email": F.isnotnull("holders"),
        "no_permission": F.isnull("permission"),
        "unknown_permission": ~permission.isin("admin", "user"),
        "unknown_rep": (permission == "user") & F.isnull("has_rates"),
    }
    violations = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    enriched_accounts = lookup_join(
        lookup_join(accounts, duplicate_emails, "address"), known_reps, "sales_rep"
    )
    return enriched_accounts.select("user_id", F.explode(violations).alias("problem"))


def build_sales_cube(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Build a cube of totals over revenue year, source, product line and rep category.

    `rolled_up` is a bitmask of the rolled-up dimensions. Lines are pre-aggregated per rep to reduce
    the input to the 16 grouping sets and the exact distinct count of reps.
    """
    by_rep = lines.groupBy(
        F.year("rev_date").alias("rev_year"), "source", "product_line", "sales_rep"
    ).agg(
        F.count("*").alias("lines"),
        F.sum("sales_amount").alias("sales"),
        F.sum("revenue_amount").alias("revenue"),
        total("sales_amount", where=F.col("sales_amount") < 0).alias("returned"),
    )
    dimensions = ("rev_year", "source", "line_key", "rep_category")
    amount_columns = ("sales", "revenue", "returned")
    return (
        lookup_join(
            by_rep.withColumn("line_key", F.lower("product_line")), rates, "sales_rep"
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("lines").alias("line_count"),
            F.count_distinct("sales_rep").alias("rep_count"),
            *totals(*amount_columns),
        )
        .select("rolled_up", *dimensions, "line_count", "rep_count", *amount_columns)
    )
