"""Queries that backfill a streaming job from its full input table and return the persisted output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierbook.functions.money import totals
from tierbook.sources.inputs import Inputs
from tierbook.sources.warehouse import Warehouse
from tierbook.streaming.lines import (
    MonthlyAttainmentJob,
    PricedFactsJob,
    ThresholdAlertsJob,
    TieredPayoutJob,
)
from tierbook.streaming.uploads import EditStateJob, StatementIngestJob


def stream_statement_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest statements as uploads arrive, and aggregate the facts by office, source and revenue month."""
    facts = StatementIngestJob(Inputs(spark, data_dir), Warehouse(spark)).backfill()
    return facts.groupBy("office_id", "source", "rev_period").agg(
        F.count("*").alias("line_count"),
        F.count("upload_id").alias("new_lines"),
        *totals(sales="sales_amount", revenue="revenue_amount", tier1="tier1_amount"),
    )


def stream_priced_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price lines as they arrive, and append each to a fact table exactly once."""
    return PricedFactsJob(Inputs(spark, data_dir), Warehouse(spark)).backfill()


def stream_monthly_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each rep's monthly sales and attainment as lines arrive."""
    return MonthlyAttainmentJob(Inputs(spark, data_dir), Warehouse(spark)).backfill()


def stream_tiered_payout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update payouts as lines arrive, restating a year when late data shifts its threshold crossing."""
    return TieredPayoutJob(Inputs(spark, data_dir), Warehouse(spark)).backfill()


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain alerts recording when each rep's saved sales first reached a threshold."""
    return ThresholdAlertsJob(Inputs(spark, data_dir), Warehouse(spark)).backfill()


def stream_edit_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stream of manual edits into the current correction state of each statement line."""
    return EditStateJob(Inputs(spark, data_dir), Warehouse(spark)).backfill()
