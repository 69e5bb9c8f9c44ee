"""Invoices grouped by customer, with subtotal rows and repeated values left blank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.functions.cells import (
    clean_id,
    parse_date,
    parse_integer,
    parse_money,
    parse_rate,
)
from tierbook.functions.money import RATE_TYPE
from tierbook.functions.text import contains_ignore_case
from tierbook.operators.ordered import RowOrder, forward_fill
from tierbook.portfolio.attribution import TerritoryRule
from tierbook.statements.formats.spec import StatementFormat
from tierbook.statements.sheets import Layout, drop_empty_rows

LAYOUT = Layout(
    "grouped",
    header_row=3,
    columns={
        "Sales Rep": "vendor_rep",
        "Cust. ID": "cust_id",
        "Cust- Name": "cust_name",
        "Name": "name",
        "Address": "address",
        "City": "city",
        "State": "state",
        "Invoice": "invoice",
        "SKU": "sku",
        "Inv Date": "inv_date",
        "Due Date": "due_date",
        "ClosedDate": "rev_date",
        "Days Past": "days_past",
        "Rep %": "rep_rate",
        "Invoice Total": "invoice_total",
        "Total Rep Due": "total_rep_due",
    },
)

_FORWARD_FILL_COLUMNS = (
    "vendor_rep cust_id cust_name name address city state invoice".split()
)


def classify_total_row() -> Column:
    """Return `grand` or `customer` for a total row, and null otherwise."""
    return F.when(contains_ignore_case("first_cell", "total"), "grand").when(
        contains_ignore_case("cust_id", "total"), "customer"
    )


def clean(rows: DataFrame, order: RowOrder) -> DataFrame:
    detail_rows = drop_empty_rows(rows).filter(classify_total_row().isNull())
    return forward_fill(detail_rows, order, _FORWARD_FILL_COLUMNS).withColumns(
        {
            "invoice": clean_id("invoice"),
            "days_past": parse_integer("days_past"),
            "rep_rate": parse_rate("rep_rate", percent=False, decimal_comma=True),
            **{name: parse_date(name) for name in ("inv_date", "due_date", "rev_date")},
            **{name: parse_money(name) for name in ("invoice_total", "total_rep_due")},
        }
    )


FORMAT = StatementFormat(
    LAYOUT,
    clean,
    ordered=True,
    columns="""vendor_rep sales_rep cust_id cust_name name address city state invoice sku inv_date due_date
        rev_date days_past rep_rate invoice_total total_rep_due""".split(),
    product_line="Sterile Care",
    line_columns={
        "customer_key": "name",
        "customer": "cust_name",
        "state": "state",
        "invoice_no": "invoice",
        "item_code": "sku",
        "sales_amount": "invoice_total",
        "stated_rate": "rep_rate",
        "revenue_amount": "total_rep_due",
    },
    own_types={
        "inv_date": "date",
        "due_date": "date",
        "days_past": "int",
        "rep_rate": RATE_TYPE,
    },
    hashed="sales_rep invoice sku inv_date due_date rev_date invoice_total".split(),
    territory=TerritoryRule("grouped", key="name"),
)
