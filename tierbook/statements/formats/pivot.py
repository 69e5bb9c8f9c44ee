"""A pivot-table export of the paged report's records. It has no dates, so the uploader selects the month."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierbook.functions.cells import clean_id, parse_money
from tierbook.operators.joins import filter_not_null
from tierbook.statements.formats import paged
from tierbook.statements.sheets import Layout

LAYOUT = Layout(
    "pivot",
    header_row=0,
    columns={
        "Row Labels": "client_name",
        "St": "state",
        "ZIP Code": "zip",
        "Invoice #": "invoice_no",
        "Item": "item_id",
        "CommRate": "comm_rate",
        "Sum of Net Sales Amount": "net_sales_amount",
        "Sum of Comm $": "comm_amount",
    },
)

AGENCY_REP_CODE = "AGENCY"


def clean(rows: DataFrame) -> DataFrame:
    """Keep the rows where all pivot keys are non-null, which excludes subtotals."""
    return filter_not_null(
        rows, "state", "zip", "invoice_no", "item_id", "comm_rate"
    ).withColumns(
        {
            "rev_date": F.col("chosen_rev_date"),
            "rep_code": F.lit(AGENCY_REP_CODE),
            "sales_rep": F.lit(None).cast("string"),
            **{name: clean_id(name) for name in ("zip", "invoice_no")},
            **{name: parse_money(name) for name in paged.AMOUNT_COLUMNS},
        }
    )


FORMAT = replace(paged.FORMAT, layout=LAYOUT, clean=clean, ordered=False)
