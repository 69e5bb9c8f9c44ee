"""Project billings that already include the sales rep. A single unparseable date rejects the entire file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.functions.cells import parse_money, parse_rate, parse_us_date
from tierbook.functions.money import MONEY_TYPE, RATE_TYPE
from tierbook.functions.text import collapsed
from tierbook.operators.joins import filter_not_null
from tierbook.statements.formats.spec import StatementFormat
from tierbook.statements.sheets import Layout

# The sheet's "Sales Rep" column is ignored because it only contains the agency name.
LAYOUT = Layout(
    "project",
    header_row=0,
    columns={
        "Name": "sales_rep",
        "Company": "company",
        "Date": "rev_date",
        "Document Number": "document_number",
        "Customer:Project": "customer_project",
        "Item: Name": "item_name",
        "Description": "description",
        "Quantity": "quantity",
        "Total": "total",
        "Commission %": "commission_rate",
        "Formula": "formula",
        "Ship To": "ship_to",
    },
)


def bad_date() -> Column:
    return F.when(
        F.isnotnull("sales_rep") & parse_us_date("rev_date", "/").isNull(),
        F.col("rev_date"),
    )


def clean(rows: DataFrame) -> DataFrame:
    return filter_not_null(rows, "sales_rep").withColumns(
        {
            "sales_rep": collapsed("sales_rep"),
            "rev_date": parse_us_date("rev_date", "/"),
            "commission_rate": parse_rate("commission_rate", percent=True),
            **{name: parse_money(name) for name in ("quantity", "total", "formula")},
        }
    )


FORMAT = StatementFormat(
    LAYOUT,
    clean,
    columns="""sales_rep company rev_date document_number customer_project item_name description quantity
        total commission_rate formula ship_to""".split(),
    product_line="Inspection",
    line_columns={
        "customer_key": "company",
        "customer": "company",
        "invoice_no": "document_number",
        "item_code": "item_name",
        "description": "description",
        "quantity": "quantity",
        "sales_amount": "total",
        "stated_rate": "commission_rate",
        "revenue_amount": "formula",
    },
    own_types={"quantity": MONEY_TYPE, "commission_rate": RATE_TYPE},
    hashed="customer_project item_name description quantity total commission_rate formula".split(),
    bad_date=bad_date,
)
