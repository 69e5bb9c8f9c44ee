"""The agency's internal accounting export, where each line's revenue is its margin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.functions.cells import is_zero, money_or_zero, parse_money, parse_us_date
from tierbook.functions.money import MONEY_TYPE
from tierbook.functions.text import contains_ignore_case
from tierbook.operators.joins import filter_not_null
from tierbook.statements.formats.spec import StatementFormat
from tierbook.statements.sheets import Layout

LAYOUT = Layout(
    "ledger",
    header_row=4,
    columns={
        "Date": "rev_date",
        "Service Lines": "service_line",
        "Customer": "customer",
        "Transaction type": "transaction_type",
        "Amount line": "amount_cell",
        "Purchase price": "price_cell",
        "Quantity": "quantity",
        "Num": "num",
        "Line order": "line_order",
        "Purchase description": "purchase_description",
        "Sales Rep Name": "sales_rep",
        "Sales Rep Territory": "sales_rep_territory",
        "Product/Service": "product_service",
        "Company name": "company_name",
    },
    optional=("Company name",),
)

# Internal stock transfers are booked against this company and are not sales.
TRANSFER_COMPANY = "Internal Transfers"


def _margin() -> Column:
    """Compute the margin as amount - quantity * unrounded purchase price, rounding only once.

    Multiplying by the full-precision price would exceed Spark's 38-digit decimal precision and round early,
    so the rounded price and its sub-cent remainder are multiplied separately.
    """
    unrounded_price = parse_money("price_cell", "decimal(33,20)")
    price_remainder = F.zeroifnull(
        (unrounded_price - F.col("purchase_price")).try_cast("decimal(20,20)")
    )
    base_margin = (
        F.col("amount_line") - F.col("quantity") * F.col("purchase_price")
    ).try_cast("decimal(18,4)")
    return (
        base_margin - F.col("quantity") * price_remainder.cast("decimal(20,20)")
    ).try_cast(MONEY_TYPE)


def clean(rows: DataFrame) -> DataFrame:
    """Keep line items with a valid date, excluding document headers, transfers and shipping charges."""
    sales = rows.filter(
        ~is_zero("line_order")
        & ~F.col("company_name").eqNullSafe(TRANSFER_COMPANY)
        & ~contains_ignore_case("purchase_description", "shipping")
    ).withColumn("rev_date", parse_us_date("rev_date", "/"))
    amount_columns = {
        "amount_line": "amount_cell",
        "purchase_price": "price_cell",
        "quantity": "quantity",
    }
    return (
        filter_not_null(sales, "quantity", "rev_date")
        .withColumns(
            {
                name: money_or_zero(raw_column)
                for name, raw_column in amount_columns.items()
            }
        )
        .withColumn("margin", _margin())
    )


FORMAT = StatementFormat(
    LAYOUT,
    clean,
    columns="""rev_date product_line service_line customer transaction_type amount_line purchase_price
        quantity margin num line_order purchase_description sales_rep sales_rep_territory
        product_service""".split(),
    product_line=None,
    line_columns={
        "customer_key": "customer",
        "customer": "customer",
        "invoice_no": "num",
        "item_code": "product_service",
        "description": "purchase_description",
        "service_line": "service_line",
        "quantity": "quantity",
        "sales_amount": "amount_line",
        "revenue_amount": "margin",
    },
    own_types={"purchase_price": MONEY_TYPE, "quantity": MONEY_TYPE},
    hashed="rev_date product_line service_line customer sales_rep".split(),
)
