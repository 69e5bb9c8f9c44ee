"""Sheets that map the ledger's services to product lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierbook.operators.joins import lookup_join
from tierbook.operators.ordered import number_rows
from tierbook.portfolio.attribution import deduplicate_service_map
from tierbook.statements.sheets import Layout, Sheets, drop_empty_rows

SHEET = Layout(
    "service_sheet",
    header_row=0,
    columns={"Service Lines": "service_line", "Product Lines": "product_line"},
)


def read_service_map(sheets: Sheets, upload_id: int) -> DataFrame:
    """Read an uploaded sheet as a service map, assigning a 1-based `map_id` in row order."""
    rows = drop_empty_rows(sheets.data_rows(SHEET)).filter(
        F.col("upload_id") == upload_id
    )
    entries = rows.select("upload_id", "row_no", *SHEET.columns.values())
    return number_rows(entries, ["upload_id"], ["row_no"], "map_id")


def diff_service_maps(new_map: DataFrame, old_map: DataFrame) -> DataFrame:
    """Return each entry of the new map with its previous product line and whether deduplication keeps it."""
    last_entries = new_map.groupBy("service_line").agg(
        F.max("map_id").alias("last_entry")
    )
    previous = deduplicate_service_map(old_map).withColumnRenamed(
        "product_line", "previous_line"
    )
    return lookup_join(
        lookup_join(new_map, last_entries, "service_line"), previous, "service_line"
    ).select(
        F.col("map_id").alias("position"),
        "upload_id",
        "service_line",
        "product_line",
        F.col("map_id").eqNullSafe(F.col("last_entry")).alias("is_effective"),
        "previous_line",
    )
