"""Order system export. IDs are preserved as strings, and no rows are dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tierbook.functions.cells import infer_rate, money_or_zero, parse_date
from tierbook.functions.money import MONEY_TYPE, RATE_TYPE
from tierbook.portfolio.attribution import TerritoryRule
from tierbook.statements.formats.spec import StatementFormat
from tierbook.statements.sheets import Layout

LAYOUT = Layout(
    "direct",
    header_row=2,
    columns={
        "Salesperson Number": "salesperson_number",
        "AR Division Number": "ar_division_number",
        "Customer Number": "customer_number",
        "Bill To Name": "bill_to_name",
        "Ship To Name": "ship_to_name",
        "Invoice Number": "invoice_number",
        "Invoice Date": "rev_date",
        "Customer PO Number": "customer_po_number",
        "Item Code": "item_code",
        "Alias Item Number": "alias_item_number",
        "Item Code Description": "item_code_description",
        "Quantity Ordered": "quantity_ordered",
        "Qty Shipped": "qty_shipped",
        "Quantity Backordered": "quantity_backordered",
        "Unit Price": "unit_price",
        "Extension": "extension",
        "Comment": "comment",
        "Order Date": "order_date",
        "Sales Order Number": "sales_order_number",
        "Ship To State": "ship_to_state",
        "Ship To Zip Code": "ship_to_zip_code",
        "UD F LOTBUS": "ud_f_lotbus",
        "Commission Percentage": "commission_rate",
        "Commission Amount": "commission_amount",
    },
)

_AMOUNT_COLUMNS = "quantity_ordered qty_shipped quantity_backordered unit_price extension commission_amount".split()


def clean(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "commission_rate": infer_rate("commission_rate"),
            **{name: parse_date(name) for name in ("rev_date", "order_date")},
            **{name: money_or_zero(name) for name in _AMOUNT_COLUMNS},
        }
    )


FORMAT = StatementFormat(
    LAYOUT,
    clean,
    columns=[*LAYOUT.columns.values(), "sales_rep"],
    product_line="Surgical",
    line_columns={
        "customer_key": "customer_number",
        "customer": "bill_to_name",
        "state": "ship_to_state",
        "zip": "ship_to_zip_code",
        "invoice_no": "invoice_number",
        "item_code": "item_code",
        "description": "item_code_description",
        "quantity": "qty_shipped",
        "sales_amount": "extension",
        "stated_rate": "commission_rate",
        "revenue_amount": "commission_amount",
    },
    own_types={
        **dict.fromkeys(
            ["quantity_ordered", "qty_shipped", "quantity_backordered", "unit_price"],
            MONEY_TYPE,
        ),
        "order_date": "date",
        "commission_rate": RATE_TYPE,
    },
    hashed="customer_number invoice_number sales_rep rev_date extension item_code".split(),
    territory=TerritoryRule(
        "direct", key="customer_number", customer_field="Customer Number"
    ),
    checked="customer_number qty_shipped unit_price extension commission_rate commission_amount".split(),
)
