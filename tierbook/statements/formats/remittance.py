"""Paid documents, attributed to reps by ship-to zip, customer and payment date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierbook.functions.cells import clean_id, parse_money, parse_rate, parse_us_date
from tierbook.functions.money import RATE_TYPE
from tierbook.functions.text import contains_ignore_case
from tierbook.operators.ordered import RowOrder, forward_fill
from tierbook.portfolio.attribution import TerritoryRule
from tierbook.statements.formats.spec import StatementFormat
from tierbook.statements.sheets import Layout, drop_empty_rows

LAYOUT = Layout(
    "remittance",
    header_row=1,
    columns={
        "Agency": "agency",
        "Rep": "vendor_rep",
        "Doc Num": "doc_num",
        "Customer": "customer",
        "PO Number": "po_number",
        "Ship To Zip": "ship_to_zip",
        "Date Paid": "rev_date",
        "Contract": "contract",
        "Item Class": "item_class",
        "Comm Rate": "comm_rate",
        "Doc Amt": "doc_amt",
        "Comm Amt": "comm_amt",
    },
)

_FILL_FROM_ANY_ROW_COLUMNS = (
    "vendor_rep customer po_number ship_to_zip item_class rev_date".split()
)
_FILL_FROM_RATED_ROW_COLUMNS = "agency contract doc_num".split()


def clean(rows: DataFrame, order: RowOrder) -> DataFrame:
    """Keep rows with a rate. Forward-fill customer fields from any row, document fields only from rows with a rate."""
    has_rate = F.isnotnull("comm_rate")
    detail_rows = (
        drop_empty_rows(rows)
        .filter(~contains_ignore_case("doc_num", "total"))
        .withColumns(
            {
                "rev_date": parse_us_date("rev_date", "-"),
                "comm_rate": parse_rate("comm_rate", percent=True, decimal_comma=True),
            }
        )
        .withColumns(
            {
                name: F.when(has_rate, F.col(name))
                for name in _FILL_FROM_RATED_ROW_COLUMNS
            }
        )
    )
    return (
        forward_fill(
            detail_rows,
            order,
            _FILL_FROM_ANY_ROW_COLUMNS + _FILL_FROM_RATED_ROW_COLUMNS,
        )
        .filter(has_rate)
        .withColumns(
            {name: clean_id(name) for name in ("vendor_rep", "ship_to_zip")}
            | {name: parse_money(name) for name in ("doc_amt", "comm_amt")}
        )
        .withColumn("territory_key", F.concat("ship_to_zip", F.lit("; "), "customer"))
    )


FORMAT = StatementFormat(
    LAYOUT,
    clean,
    ordered=True,
    columns="""agency vendor_rep doc_num customer po_number ship_to_zip rev_date contract item_class
        comm_rate doc_amt comm_amt territory_key sales_rep""".split(),
    product_line="Storage",
    line_columns={
        "customer_key": "territory_key",
        "customer": "customer",
        "zip": "ship_to_zip",
        "invoice_no": "doc_num",
        "item_code": "item_class",
        "contract": "contract",
        "sales_amount": "doc_amt",
        "stated_rate": "comm_rate",
        "revenue_amount": "comm_amt",
    },
    own_types={"comm_rate": RATE_TYPE},
    hashed="territory_key sales_rep po_number customer ship_to_zip rev_date".split(),
    territory=TerritoryRule(
        "remittance", key="territory_key", dated=True, ignore_leading_zeros=True
    ),
)
