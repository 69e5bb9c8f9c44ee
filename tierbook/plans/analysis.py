"""Queries that audit the stored lines and analyse customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierbook.analytics import audits, customers, sketches
from tierbook.sources.inputs import Inputs


def _read_master_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["master_lines"]


def audit_stated_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines where the commission a vendor paid the agency does not match its stated rate."""
    return audits.find_commission_mismatches(_read_master_lines(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored lines that duplicate an earlier line and may therefore be paid twice."""
    return audits.find_duplicate_lines(_read_master_lines(spark, data_dir))


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its original sale to detect commission clawed back from the wrong rep or year."""
    return audits.match_returns_to_sales(_read_master_lines(spark, data_dir))


def setup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose rates, threshold or objectives are missing or ambiguous."""
    inputs = Inputs(spark, data_dir)
    return audits.find_incomplete_setups(
        inputs["master_lines"],
        inputs["rep_rates"],
        inputs["tier_thresholds"],
        inputs["rep_objectives"],
    )


def upload_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revenue months with no uploaded statement, per office and source."""
    return audits.find_missing_months(_read_master_lines(spark, data_dir))


def unassigned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers whose sales earn no rep a commission, ranked by descending revenue."""
    return customers.find_unassigned_customers(_read_master_lines(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Return each rep's top customers by revenue per year, with their share of the rep's revenue."""
    return customers.get_top_customers_by_revenue(
        _read_master_lines(spark, data_dir), places
    )


def link_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts from all sources into customer groups by shared names and acquisitions."""
    return customers.cluster_customer_accounts(_read_master_lines(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers per product line, by month and over the trailing year."""
    return sketches.estimate_active_customers(_read_master_lines(spark, data_dir))


def approx_sale_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale amount percentiles per product line and year to help set objectives and thresholds."""
    return sketches.estimate_sale_quantiles(_read_master_lines(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that account for at least one percent of a source's lines, with estimated counts."""
    return sketches.find_frequent_customers(_read_master_lines(spark, data_dir))
