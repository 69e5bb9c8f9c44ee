"""Queries that train on the years before `year` and return predictions alongside actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierbook.functions.periods import period_year
from tierbook.models.forecast import forecast_seasonal_sales
from tierbook.models.line_rep import suggest_reps
from tierbook.models.product_line import predict_product_lines
from tierbook.models.tier2 import predict_crossing_probabilities
from tierbook.sources.inputs import Inputs

HELD_OUT_YEAR = 2025


def forecast_monthly_sales(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Forecast a year of monthly sales per rep and product line, for use as proposed objectives."""
    return forecast_seasonal_sales(Inputs(spark, data_dir)["master_lines"], year)


def predict_tier2(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Predict each rep's probability of reaching tier 2 as of mid-year, for accruing catch-up payouts."""
    inputs = Inputs(spark, data_dir)
    return predict_crossing_probabilities(
        inputs["master_lines"], inputs["tier_thresholds"], year
    )


def suggest_line_rep(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Suggest a rep for each report line, which would otherwise need manual assignment."""
    lines = Inputs(spark, data_dir)["master_lines"]
    report_lines = lines.filter(
        (F.col("source") == "report") & (period_year("comm_period") >= year)
    )
    return suggest_reps(lines, report_lines, year).select(
        "line_id", F.col("sales_rep").alias("actual_rep"), "suggested_rep", "confidence"
    )


def classify_product_line(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Predict each ledger line's product line from its description, for use with unmapped services."""
    ledger_lines = Inputs(spark, data_dir)["master_lines"].filter(
        F.col("source") == "ledger"
    )
    is_training_row = period_year("comm_period") < year
    return predict_product_lines(
        ledger_lines.filter(is_training_row), ledger_lines.filter(~is_training_row)
    ).select("line_id", F.lower("product_line").alias("actual_line"), "predicted_line")
