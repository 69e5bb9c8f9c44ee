"""Shipment statement format: shipped invoice lines. The rep is looked up by customer ID, overriding the vendor's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierbook.functions.cells import money_or_zero, parse_date, parse_money, parse_rate
from tierbook.functions.money import MONEY_TYPE, RATE_TYPE
from tierbook.functions.text import is_blank
from tierbook.portfolio.attribution import TerritoryRule
from tierbook.statements.formats.spec import StatementFormat
from tierbook.statements.sheets import Layout

LAYOUT = Layout(
    "shipment",
    header_row=0,
    columns={
        "Invoice ID": "invoice_id",
        "Invoice Date": "rev_date",
        "Customer ID": "customer_id",
        "Bill Name": "bill_name",
        "Sales Order ID": "sales_order_id",
        "Item ID": "item_id",
        "Item Name": "item_name",
        "Prod Fam": "prod_fam",
        "Unit Price": "unit_price",
        "Ship Qty": "ship_qty",
        "Customer Type": "customer_type",
        "Ship To Name": "ship_to_name",
        "Address Ship to": "address_ship_to",
        "Ship To City": "ship_to_city",
        "Ship To State": "ship_to_state",
        "Sales Rep Name": "vendor_rep",
        "Line Amount": "line_amount",
        "Commission %": "commission_rate",
        "Commission $": "commission_amount",
    },
)

_TOTAL_ROW_FILL_COLUMNS = (
    "vendor_rep",
    "line_amount",
    "commission_rate",
    "commission_amount",
)


def clean(rows: DataFrame) -> DataFrame:
    detail_columns = [
        f"raw.{name}"
        for name in LAYOUT.columns.values()
        if name not in _TOTAL_ROW_FILL_COLUMNS
    ]
    return rows.filter(~is_blank(F.concat_ws("", *detail_columns))).withColumns(
        {
            "rev_date": parse_date("rev_date"),
            "ship_qty": money_or_zero("ship_qty"),
            "commission_rate": parse_rate("commission_rate", percent=False),
            **{
                name: parse_money(name)
                for name in ("unit_price", "line_amount", "commission_amount")
            },
        }
    )


FORMAT = StatementFormat(
    LAYOUT,
    clean,
    columns="""invoice_id rev_date customer_id bill_name sales_order_id item_id item_name prod_fam
        unit_price ship_qty customer_type ship_to_name address_ship_to ship_to_city ship_to_state sales_rep
        line_amount commission_rate commission_amount""".split(),
    product_line="Lighting",
    line_columns={
        "customer_key": "customer_id",
        "customer": "bill_name",
        "state": "ship_to_state",
        "invoice_no": "invoice_id",
        "item_code": "item_id",
        "description": "item_name",
        "quantity": "ship_qty",
        "sales_amount": "line_amount",
        "stated_rate": "commission_rate",
        "revenue_amount": "commission_amount",
    },
    own_types={
        "unit_price": MONEY_TYPE,
        "ship_qty": MONEY_TYPE,
        "commission_rate": RATE_TYPE,
    },
    hashed="invoice_id item_id sales_rep rev_date line_amount ship_qty".split(),
    territory=TerritoryRule("shipment", key="customer_id"),
)
