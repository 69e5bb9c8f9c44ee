"""Jobs that load uploaded reference data sheets: territories, rates, the service map and objectives.

A table that doesn't exist in the warehouse yet is seeded from the input table of the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierbook.operators.joins import lookup_join
from tierbook.operators.staging import run_concurrently, materialize, scratch_scope
from tierbook.portfolio import objectives, rates, services, territories
from tierbook.portfolio.uploads import (
    get_latest_valid_uploads,
    get_latest_uploads,
    number_rows_by_office,
    read_upload_rows,
)
from tierbook.sources.inputs import SCHEMAS, Inputs
from tierbook.sources.tables import Table
from tierbook.sources.warehouse import Warehouse
from tierbook.statements.sheets import Layout, Sheets


def _with_null_lineage(df: DataFrame) -> DataFrame:
    return df.withColumns({"upload_id": F.lit(None), "row_no": F.lit(None)})


def _validate_and_quarantine_sheets(
    warehouse: Warehouse, sheets: Sheets, layout: Layout, validation_errors: DataFrame
) -> DataFrame:
    """Quarantine invalid sheets with their validation errors and return the latest valid upload per office."""
    files = sheets.uploads.select("upload_id", "office_id", "file_name")
    quarantined = warehouse.publish(
        f"{layout.name}_quarantine", lookup_join(validation_errors, files, "upload_id")
    )
    return get_latest_valid_uploads(sheets, quarantined)


def _overwrite_office_rows(
    warehouse: Warehouse,
    table_name: str,
    stored: Callable[[], DataFrame],
    uploaded: DataFrame,
    offices: DataFrame,
) -> Table:
    table = warehouse.table(table_name, uploaded.schema, key=["office_id"])
    if not table.exists():
        table.store(stored())
    table.replace(uploaded, cleared=offices)
    return table


def save_territories(inputs: Inputs, warehouse: Warehouse) -> Table:
    """Overwrite each office's territories with its latest valid sheet. Invalid sheets are not applied."""
    with scratch_scope(inputs.spark):
        sheets = Sheets(inputs, territories.SHEET)
        validation_errors = territories.sheet_findings(sheets, inputs["rep_rates"])
        latest_uploads = _validate_and_quarantine_sheets(
            warehouse, sheets, territories.SHEET, validation_errors
        )
        entries = territories.read_entries(
            read_upload_rows(sheets, territories.SHEET, latest_uploads)
        )
        return _overwrite_office_rows(
            warehouse,
            "territories",
            stored=lambda: number_rows_by_office(
                inputs["territories"], "territory_id", territories.COLUMNS
            ),
            uploaded=number_rows_by_office(entries, "row_no", territories.COLUMNS),
            offices=latest_uploads,
        )


def save_rates(inputs: Inputs, warehouse: Warehouse) -> Table:
    """Overwrite each office's rates with its latest valid sheet, deleting the rates of reps it omits."""
    with scratch_scope(inputs.spark):
        sheets = Sheets(inputs, rates.SHEET)
        latest_uploads = _validate_and_quarantine_sheets(
            warehouse, sheets, rates.SHEET, rates.validate_sheets(sheets)
        )
        entries = rates.parse_entries(
            read_upload_rows(sheets, rates.SHEET, latest_uploads)
        )
        return _overwrite_office_rows(
            warehouse,
            "rep_rates",
            stored=lambda: number_rows_by_office(
                inputs["rep_rates"], "rate_id", rates.COLUMNS
            ),
            uploaded=number_rows_by_office(entries, "row_no", rates.COLUMNS),
            offices=latest_uploads,
        )


def save_service_map(inputs: Inputs, warehouse: Warehouse) -> Table:
    """Overwrite the entire service map with the latest complete sheet across all offices, if there is one."""
    table = warehouse.table(
        "service_map", f"{SCHEMAS['service_map']}, upload_id bigint"
    )
    with scratch_scope(inputs.spark):
        sheets = Sheets(inputs, services.SHEET)
        upload_id = get_latest_uploads(sheets.complete_uploads, []).first().upload_id
        if upload_id is not None:
            table.store(services.read_service_map(sheets, upload_id))
        elif not table.exists():
            table.store(_with_null_lineage(inputs["service_map"]))
    return table


def save_objectives(inputs: Inputs, warehouse: Warehouse) -> Sequence[Table]:
    """Overwrite each office's plan year with its latest grid and return the objective and threshold tables."""
    with scratch_scope(inputs.spark):
        sheets = Sheets(inputs, objectives.SHEET_LAYOUT)
        latest_grids = objectives.get_latest_grids(sheets)
        grid_rows = materialize(
            objectives.read_grid_rows(sheets, latest_grids), "grid-rows"
        )

        def overwrite_plan_years(table_name: str, uploaded: DataFrame) -> Table:
            table = warehouse.table(
                table_name,
                uploaded.schema,
                key=objectives.OFFICE_YEAR_KEYS,
                partition_by=["plan_year"],
            )
            if not table.exists():
                table.store(_with_null_lineage(inputs[table_name]))
            table.replace(uploaded, cleared=latest_grids)
            return table

        return run_concurrently(
            inputs.spark,
            lambda: overwrite_plan_years(
                "rep_objectives", objectives.extract_objectives(grid_rows)
            ),
            lambda: overwrite_plan_years(
                "tier_thresholds", objectives.extract_thresholds(grid_rows)
            ),
        )
