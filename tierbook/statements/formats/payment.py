"""A list of clients, each followed by its payments and the invoices they settle."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.functions.cells import clean_id, money_or_zero, parse_date
from tierbook.functions.money import MONEY_TYPE
from tierbook.operators.ordered import RowOrder, forward_fill, with_neighbours
from tierbook.portfolio.attribution import TerritoryRule
from tierbook.statements.formats.spec import StatementFormat
from tierbook.statements.sheets import Layout, drop_empty_rows

# Client names are in the first column, which has no header. Rows containing only amounts are totals.
LAYOUT = Layout(
    "payment",
    header_row=4,
    columns={
        "Date": "date",
        "Transaction Type": "transaction_type",
        "Memo/Description": "memo",
        "Num": "num",
        "Invoiced": "invoiced",
        "Paid": "paid",
    },
    telling_cells=5,
)

# The vendor's flat commission on every payment.
FLAT_RATE = Decimal("0.07")


def _is_payment_invoice_pair(first: str, second: str) -> Column:
    return F.col(first).eqNullSafe("Payment") & F.col(second).eqNullSafe("Invoice")


def clean(rows: DataFrame, order: RowOrder) -> DataFrame:
    """Merge each payment with the invoice in the next row. Unmatched rows are kept for validation to flag."""
    is_client = F.isnotnull("first_cell")
    entries = drop_empty_rows(rows).withColumns(
        {
            "entry": F.when(~is_client, F.col("transaction_type")),
            "client_above": F.col("first_cell"),
        }
    )
    entries = with_neighbours(
        forward_fill(entries, order, ["client_above"]),
        order,
        ["entry", "date", "memo", "num", "invoiced"],
        {"previous": -1, "next": 1, "after_next": 2},
    )
    is_matched_payment = _is_payment_invoice_pair("entry", "next.entry")
    is_matched_invoice = _is_payment_invoice_pair("previous.entry", "entry")
    is_redundant_client = is_client & (
        F.isnull("next") | _is_payment_invoice_pair("next.entry", "after_next.entry")
    )

    def get_invoice_value(name: str) -> Column:
        return F.when(is_matched_payment, F.col(f"next.{name}")).otherwise(F.col(name))

    return (
        entries.filter(~is_matched_invoice & ~is_redundant_client)
        .withColumns(
            {name: get_invoice_value(name) for name in ("memo", "num", "invoiced")}
        )
        .withColumn("num", F.replace("num", F.lit(",")))
        .withColumns(
            {
                "client_name": F.when(
                    is_client | (F.col("entry") == "Payment"), F.col("client_above")
                ),
                "rev_date": parse_date("date"),
                "invoice_date": F.when(is_matched_payment, parse_date("next.date")),
                "num": clean_id("num"),
                "invoiced": money_or_zero("invoiced"),
                "paid": money_or_zero("paid"),
            }
        )
        .withColumn("comm_amount", (F.col("paid") * FLAT_RATE).cast(MONEY_TYPE))
    )


FORMAT = StatementFormat(
    LAYOUT,
    clean,
    ordered=True,
    columns="client_name rev_date invoice_date memo num invoiced paid comm_amount sales_rep".split(),
    product_line="Miscellaneous",
    line_columns={
        "customer_key": "client_name",
        "customer": "client_name",
        "invoice_no": "num",
        "description": "memo",
        "sales_amount": "invoiced",
        "revenue_amount": "paid",
    },
    own_types={"invoice_date": "date", "comm_amount": MONEY_TYPE},
    hashed="client_name num product_line memo invoiced paid rev_date sales_rep".split(),
    territory=TerritoryRule(
        "payment", key="client_name", customer_field="Client Name", dated=True
    ),
)
