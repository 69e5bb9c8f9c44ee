"""Attribute sales to reps and product lines. The lookups never add or drop rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierbook.functions.text import clean_text, is_blank, trimmed, strip_leading_zeros
from tierbook.operators.intervals import covers, flatten_ranges
from tierbook.operators.joins import lookup_join, salted_lookup_join, filter_not_null

# For these sources, reps are provided in the data or assigned manually.
SOURCES_WITHOUT_TERRITORIES = ("report", "ledger", "project")


@dataclass(frozen=True)
class TerritoryRule:
    """Configuration for joining a statement's `key` column to the territories of `source`.

    If `customer_field` is set, only territories defined for that field match. If `dated` is true,
    only those valid on the line's revenue date match. The lowest `territory_id` takes precedence.
    """

    source: str
    key: str
    customer_field: str | None = None
    dated: bool = False
    ignore_leading_zeros: bool = False


def _get_first_territories(territories: DataFrame) -> DataFrame:
    """Return the territory with the lowest ID for each `account`, ignoring validity dates."""
    territory = F.struct(
        "territory_id",
        F.col("source").alias("territory_source"),
        F.col("sales_rep").alias("territory_rep"),
    )
    return (
        territories.groupBy("account")
        .agg(F.min(territory).alias("first"))
        .select("account", "first.*")
    )


def _flatten_territory_ranges(territories: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build non-overlapping date ranges per `keys` to prevent join fan-out, keeping each day's lowest territory ID."""
    candidates = filter_not_null(territories, *keys).withColumnRenamed(
        "sales_rep", "territory_rep"
    )
    return flatten_ranges(candidates, keys, "territory_id", ["territory_rep"])


def attribute_rep(
    records: DataFrame, territories: DataFrame, rule: TerritoryRule
) -> DataFrame:
    """Add the `sales_rep` who owns each record's customer, or null if no territory matches."""
    candidates = territories.filter(F.col("source") == rule.source)
    if rule.customer_field:
        candidates = candidates.filter(F.col("customer_field") == rule.customer_field)
    territory_key = trimmed("field_value")
    record_key = F.col(rule.key)
    if rule.ignore_leading_zeros:
        territory_key = strip_leading_zeros(territory_key)
        record_key = strip_leading_zeros(record_key)
    lines = records.withColumn("account", record_key)
    candidates = candidates.withColumn("account", territory_key)
    if rule.dated:
        attributed = lookup_join(
            lines,
            _flatten_territory_ranges(candidates, ["account"]),
            "account",
            where=covers("rev_date"),
        )
    else:
        attributed = lookup_join(lines, _get_first_territories(candidates), "account")
    return attributed.selectExpr(*records.columns, "territory_rep AS sales_rep")


def deduplicate_service_map(service_map: DataFrame) -> DataFrame:
    """Return the latest `product_line` for each `service_line`, without normalizing values."""
    return service_map.groupBy("service_line").agg(
        F.max_by("product_line", "map_id").alias("product_line")
    )


def map_product_line(records: DataFrame, service_map: DataFrame) -> DataFrame:
    """Add the `product_line` for each record's `service_line`, or null if the mapping is missing or blank."""
    return lookup_join(
        records,
        deduplicate_service_map(service_map).filter(~is_blank("product_line")),
        "service_line",
    )


def with_dated_territory(lines: DataFrame, territories: DataFrame) -> DataFrame:
    """Add the `territory_id` and `territory_rep` for each stored line's customer as of its revenue date."""
    join_keys = ["source", "account"]
    candidates = territories.filter(~F.col("source").isin(*SOURCES_WITHOUT_TERRITORIES))
    owners = _flatten_territory_ranges(
        candidates.withColumn("account", strip_leading_zeros(trimmed("field_value"))),
        join_keys,
    )
    keyed_lines = lines.withColumn(
        "account", strip_leading_zeros(trimmed("customer_key"))
    )
    return salted_lookup_join(
        keyed_lines, owners, join_keys, where=covers("rev_date")
    ).drop("account", "valid_from", "valid_until")


def compare_rep_attribution(lines: DataFrame, territories: DataFrame) -> DataFrame:
    """Compare each line's stored rep with the territory owner on its revenue date, for sources that use territories."""
    outcome = (
        F.when(F.isnull("territory_rep"), "unmatched")
        .when(F.isnull("sales_rep"), "assigned")
        .when(F.col("sales_rep") == F.col("territory_rep"), "same")
        .otherwise("moved")
    )
    territory_lines = lines.filter(~F.col("source").isin(*SOURCES_WITHOUT_TERRITORIES))
    return with_dated_territory(territory_lines, territories).select(
        "line_id",
        F.col("sales_rep").alias("stored_rep"),
        "territory_id",
        "territory_rep",
        outcome.alias("outcome"),
    )


def find_owners_across_sources(lines: DataFrame, territories: DataFrame) -> DataFrame:
    """Return the lowest-ID territory matching each line's customer, across all sources."""
    owners = _get_first_territories(
        territories.withColumn("account", clean_text("field_value"))
    )
    return salted_lookup_join(
        lines.withColumn("account", clean_text("customer")), owners, ["account"]
    ).select(
        "line_id", "sales_rep", "territory_id", "territory_source", "territory_rep"
    )
