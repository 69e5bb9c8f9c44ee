"""Calculate line-level commission amounts for both tiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.functions import ColumnOrName
from tierbook.functions.money import MONEY_TYPE
from tierbook.functions.periods import period_month, period_year
from tierbook.operators.joins import salted_lookup_join


def get_effective_rates(
    rates: DataFrame, order_by: ColumnOrName = "rate_id"
) -> DataFrame:
    """Deduplicate rates by exact rep name, keeping the first entry by `order_by`."""
    return rates.groupBy("sales_rep").agg(
        *[
            F.min_by(name, order_by).alias(name)
            for name in ("rep_category", "tier1_rate", "tier2_rate")
        ]
    )


def price_lines(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Join lines to their rates and add `tier1_amount` and `tier2_diff`, the extra amount paid at tier 2.

    `rates` is the output of `get_effective_rates`. Each amount is rounded once, after the rates are
    subtracted and before any aggregation. Both are null if the rep, rates or revenue are missing.
    """
    revenue = F.col("revenue_amount")
    return salted_lookup_join(lines, rates, ["sales_rep"]).withColumns(
        {
            "tier1_amount": (revenue * F.col("tier1_rate")).cast(MONEY_TYPE),
            "tier2_diff": (revenue * (F.col("tier2_rate") - F.col("tier1_rate"))).cast(
                MONEY_TYPE
            ),
        }
    )


def pricing_error_reason() -> Column:
    """Return the reason `price_lines` could not price a row, or null if it was priced."""
    return (
        F.when(F.isnull("sales_rep"), "no_rep")
        .when(F.isnull("tier1_rate"), "no_rates")
        .when(F.isnull("revenue_amount"), "no_revenue")
    )


def build_facts(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Build priced fact rows from master lines of any source, with commission and revenue year and month."""
    return price_lines(lines, rates).withColumns(
        {
            "data_source": F.concat(F.lit("master_"), "source", F.lit("_sales")),
            "comm_year": period_year("comm_period"),
            "comm_month": period_month("comm_period"),
            "rev_year": F.year("rev_date"),
            "rev_month": F.month("rev_date"),
        }
    )
