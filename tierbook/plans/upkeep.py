"""Queries that validate, save and analyse territories, rates, the service map and objectives."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierbook.jobs import upkeep
from tierbook.operators.joins import union_all, filter_not_null
from tierbook.portfolio import attribution, rates, services, territories
from tierbook.sources.inputs import Inputs
from tierbook.sources.warehouse import Warehouse
from tierbook.statements.sheets import Sheets

_LAST_CLOSED_DAY = datetime.date(2025, 12, 31)


def validate_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all blocking validation errors in the uploaded territory sheets."""
    inputs = Inputs(spark, data_dir)
    return territories.sheet_findings(
        Sheets(inputs, territories.SHEET), inputs["rep_rates"]
    )


def upload_territories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite each office's territories with its latest valid sheet and return the updated table."""
    return upkeep.save_territories(
        Inputs(spark, data_dir), Warehouse(spark, output_dir)
    ).read()


def validate_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all blocking validation errors in the uploaded commission rate sheets."""
    return rates.validate_sheets(Sheets(Inputs(spark, data_dir), rates.SHEET))


def upload_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite each office's commission rates with its latest valid sheet and return the updated table."""
    return upkeep.save_rates(
        Inputs(spark, data_dir), Warehouse(spark, output_dir)
    ).read()


def upload_service_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the service map with the latest uploaded sheet and compare each entry with its previous value."""
    inputs = Inputs(spark, data_dir)
    updated_map = upkeep.save_service_map(inputs, Warehouse(spark, output_dir)).read()
    return services.diff_service_maps(
        filter_not_null(updated_map, "upload_id"), inputs["service_map"]
    )


def save_objective_grids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite objectives and thresholds for each uploaded grid's office and year, and return both tables unioned."""
    tables = upkeep.save_objectives(
        Inputs(spark, data_dir), Warehouse(spark, output_dir)
    )
    combined = union_all(
        table.read().withColumnRenamed(kind, "amount").withColumn("kind", F.lit(kind))
        for kind, table in zip(("objective", "threshold"), tables)
    )
    return combined.select(
        "kind",
        "office_id",
        "plan_year",
        "plan_month",
        "product_line",
        "sales_rep",
        "amount",
        "upload_id",
    )


def territory_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of territory rows that assign one customer to different reps over overlapping date ranges."""
    return territories.find_ownership_conflicts(Inputs(spark, data_dir)["territories"])


def territory_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the territory ownership history, with one owner per customer and day."""
    return territories.build_ownership_history(Inputs(spark, data_dir)["territories"])


def rep_successors(
    spark: SparkSession, data_dir: str, as_of: datetime.date = _LAST_CLOSED_DAY
) -> DataFrame:
    """Resolve each former rep's active successor by following territory handovers."""
    return territories.resolve_active_successors(
        Inputs(spark, data_dir)["territories"], as_of
    )


def reattribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored line's rep with the owner of its customer as of the revenue date."""
    inputs = Inputs(spark, data_dir)
    return attribution.compare_rep_attribution(
        inputs["master_lines"], inputs["territories"]
    )


def attribute_any_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ledger line's rep with the owner of its customer in any other source."""
    inputs = Inputs(spark, data_dir)
    ledger_lines = inputs["master_lines"].filter(F.col("source") == "ledger")
    return attribution.find_owners_across_sources(ledger_lines, inputs["territories"])
