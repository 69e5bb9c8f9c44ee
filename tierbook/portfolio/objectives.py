"""Parse yearly grids of monthly objectives and thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierbook.functions.cells import parse_money
from tierbook.functions.periods import MONTH_COLUMNS, MONTH_NAMES
from tierbook.operators.joins import lookup_join, filter_not_null
from tierbook.portfolio.uploads import get_latest_uploads
from tierbook.statements.sheets import Layout, Sheets, drop_empty_rows

SHEET_LAYOUT = Layout(
    "objective_sheet",
    header_row=0,
    columns={
        "Product line": "product_line",
        "Sales Rep name": "sales_rep",
        "Commission tier threshold": "threshold",
        **dict(zip(MONTH_NAMES, MONTH_COLUMNS)),
    },
)

SUBTOTAL_LABEL = "Sub-Total"

OFFICE_YEAR_KEYS = ("office_id", "plan_year")

_ENTRY_KEYS = (*OFFICE_YEAR_KEYS, "product_line", "sales_rep", "upload_id")


def get_latest_grids(sheets: Sheets) -> DataFrame:
    """Return the latest complete upload for each office and plan year."""
    dated_uploads = filter_not_null(
        sheets.complete_uploads, "period_year"
    ).withColumnRenamed("period_year", "plan_year")
    return get_latest_uploads(dated_uploads, OFFICE_YEAR_KEYS)


def read_grid_rows(sheets: Sheets, grids: DataFrame) -> DataFrame:
    """Read the deduplicated, unparsed rows of the uploads from `get_latest_grids`, excluding subtotals."""
    rows = drop_empty_rows(sheets.data_rows(SHEET_LAYOUT)).filter(
        ~F.col("sales_rep").eqNullSafe(SUBTOTAL_LABEL)
    )
    grid_rows = lookup_join(
        rows, grids.select("upload_id", "plan_year"), "upload_id", "inner"
    )
    return grid_rows.groupBy(*_ENTRY_KEYS, "threshold", *MONTH_COLUMNS).agg(
        F.min("row_no").alias("row_no")
    )


def extract_thresholds(rows: DataFrame) -> DataFrame:
    """Return one threshold per grid row, null if the cell is blank or cannot be parsed."""
    null_id = F.lit(None).cast("bigint").alias("threshold_id")
    return rows.select(
        null_id, *_ENTRY_KEYS, "row_no", parse_money("threshold").alias("threshold")
    )


def extract_objectives(rows: DataFrame) -> DataFrame:
    """Unpivot the month columns into one objective per cell with a valid amount."""
    cells = rows.select(
        *_ENTRY_KEYS, F.posexplode(F.array(*MONTH_COLUMNS)).alias("place", "cell")
    )
    objectives = cells.select(
        *_ENTRY_KEYS,
        (F.col("place") + 1).alias("plan_month"),
        parse_money("cell").alias("objective"),
    )
    return filter_not_null(objectives, "objective")
