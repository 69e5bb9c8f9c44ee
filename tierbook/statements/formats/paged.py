"""Cells extracted from a paginated PDF report: two-line records mixed with page banners, headings and totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.functions.cells import parse_money, parse_us_date
from tierbook.functions.money import MONEY_TYPE
from tierbook.functions.text import trimmed
from tierbook.operators.joins import lookup_join, filter_not_null
from tierbook.operators.ordered import RowOrder, with_neighbours
from tierbook.statements.formats.spec import StatementFormat
from tierbook.statements.sheets import Layout, drop_empty_rows

LAYOUT = Layout(
    "paged",
    header_row=None,
    columns={
        "Name": "client_name",
        "Invoice": "invoice_no",
        "Item": "item_id",
        "Net": "net_sales_amount",
        "Rate": "comm_rate",
        "Comm": "comm_amount",
    },
)

AMOUNT_COLUMNS = ("net_sales_amount", "comm_rate", "comm_amount")

_LEADING_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
_NEIGHBOUR_OFFSETS = {"up3": -3, "up2": -2, "up1": -1, "down1": 1, "down2": 2}


def _flag_non_data_rows(rows: DataFrame, order: RowOrder) -> DataFrame:
    """Flag page banners, headings and totals with `is_furniture`, and set `banner_date` on each banner's last row.

    A banner is the first three rows in a sequence of consecutive rows whose first cell is blank.
    """
    lag3, lag2, lag1, lead1, lead2 = (
        F.coalesce(F.col(f"{row}.indented"), F.lit(False)) for row in _NEIGHBOUR_OFFSETS
    )
    is_indented = F.col("indented")
    is_banner_start = ~lag1 & is_indented & lead1 & lead2
    is_banner_middle = ~lag2 & lag1 & is_indented & lead1
    is_banner_end = ~lag3 & lag2 & lag1 & is_indented
    is_heading_or_total = (
        F.col("heading")
        | F.col("up1.heading")
        | F.col("first_cell").startswith("Total")
    )
    is_non_data = F.coalesce(
        is_banner_start | is_banner_middle | is_banner_end | is_heading_or_total,
        F.lit(False),
    )
    date_prefix = F.regexp_extract(
        F.when(is_banner_end, trimmed("printed_line")), _LEADING_DATE_PATTERN, 0
    )
    flags = {
        "indented": F.isnull("first_cell"),
        "heading": F.col("first_cell").startswith("Name"),
    }
    return (
        with_neighbours(rows.withColumns(flags), order, list(flags), _NEIGHBOUR_OFFSETS)
        .withColumns({"is_furniture": is_non_data, "banner_start": date_prefix})
        .withColumn("banner_date", parse_us_date("banner_start", "/"))
    )


def _first_value_where(column: str, where: Column) -> Column:
    return F.min_by(column, F.when(where, F.col("row_no")))


def clean(rows: DataFrame, order: RowOrder) -> DataFrame:
    """Return one record per complete row, with state and zip from the next data row, even across a page break."""
    flagged_rows = _flag_non_data_rows(drop_empty_rows(rows), order)
    is_data = ~F.col("is_furniture")
    report_metadata = flagged_rows.groupBy("upload_id").agg(
        F.trunc(
            _first_value_where("banner_date", F.isnotnull("banner_date")), "month"
        ).alias("rev_date"),
        F.replace(_first_value_where("first_cell", is_data), F.lit(".00")).alias(
            "rep_code"
        ),
    )
    data_rows = with_neighbours(
        flagged_rows.filter(is_data), order, ["first_cell"], {"next": 1}
    )
    records = filter_not_null(data_rows, "invoice_no", "item_id", *AMOUNT_COLUMNS)
    return lookup_join(records, report_metadata, "upload_id").withColumns(
        {
            "state": F.left("next.first_cell", F.lit(2)),
            "zip": F.right("next.first_cell", F.lit(5)),
            "sales_rep": F.lit(None).cast("string"),
            **{name: parse_money(name) for name in AMOUNT_COLUMNS},
        }
    )


FORMAT = StatementFormat(
    LAYOUT,
    clean,
    source="report",
    ordered=True,
    columns="""rev_date client_name invoice_no item_id net_sales_amount comm_rate comm_amount rep_code state
        zip sales_rep""".split(),
    product_line="Instruments",
    line_columns={
        "customer_key": "client_name",
        "customer": "client_name",
        "state": "state",
        "zip": "zip",
        "invoice_no": "invoice_no",
        "item_code": "item_id",
        "sales_amount": "net_sales_amount",
        "stated_rate": "comm_rate",
        "revenue_amount": "comm_amount",
    },
    own_types={"comm_rate": MONEY_TYPE},
    hashed="client_name invoice_no item_id sales_rep rev_date zip".split(),
)
