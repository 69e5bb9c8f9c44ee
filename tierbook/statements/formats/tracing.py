"""Tracing statement format: distributor sales tracings, which include the commission amount but not the rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierbook.functions.cells import clean_id, money_or_zero, parse_date
from tierbook.functions.money import MONEY_TYPE, rounded_ratio
from tierbook.portfolio.attribution import TerritoryRule
from tierbook.statements.formats.spec import StatementFormat
from tierbook.statements.sheets import Layout, drop_empty_rows

LAYOUT = Layout(
    "tracing",
    header_row=3,
    columns={
        "Source": "distributor",
        "Sales Group": "sales_group",
        "Source ID": "source_id",
        "Account Number": "account_number",
        "Account Name": "account_name",
        "Street": "street",
        "City": "city",
        "State": "state",
        "Zip": "zip",
        "Description": "description",
        "Part #": "part_no",
        "Invoice Date": "rev_date",
        "Qty Shipped": "qty_shipped",
        "UOM": "uom",
        "Sales Price": "sales_price",
        "Sales Total": "sales_total",
        "Commission": "commission",
        "Unit Price": "unit_price",
        "Agreement": "agreement",
    },
)

_AMOUNT_COLUMNS = "qty_shipped sales_price sales_total commission unit_price".split()
_COLUMNS = """distributor sales_group source_id sales_rep account_number account_name street city state zip
    description part_no rev_date qty_shipped uom sales_price sales_total commission unit_price comm_rate
    agreement""".split()


def clean(rows: DataFrame) -> DataFrame:
    return (
        drop_empty_rows(rows)
        .withColumns(
            {
                "rev_date": parse_date("rev_date"),
                **{name: clean_id(name) for name in ("source_id", "account_number")},
                **{name: money_or_zero(name) for name in _AMOUNT_COLUMNS},
            }
        )
        .withColumn(
            "comm_rate",
            F.zeroifnull(rounded_ratio("commission", "sales_total")).try_cast(
                MONEY_TYPE
            ),
        )
    )


FORMAT = StatementFormat(
    LAYOUT,
    clean,
    columns=_COLUMNS,
    product_line="Adhesives",
    line_columns={
        "customer_key": "source_id",
        "customer": "account_name",
        "state": "state",
        "zip": "zip",
        "item_code": "part_no",
        "description": "description",
        "quantity": "qty_shipped",
        "sales_amount": "sales_total",
        "stated_rate": "comm_rate",
        "revenue_amount": "commission",
    },
    own_types=dict.fromkeys(
        ["qty_shipped", "sales_price", "unit_price", "comm_rate"], MONEY_TYPE
    ),
    hashed="source_id account_number part_no rev_date comm_period sales_total".split(),
    territory=TerritoryRule(
        "tracing",
        key="source_id",
        customer_field="Source ID",
        ignore_leading_zeros=True,
    ),
    checked=[
        name for name in _COLUMNS if name not in ("rev_date", "comm_rate", "agreement")
    ],
)
