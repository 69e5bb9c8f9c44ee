"""Validate, parse and preview commission rate sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.commission.pricing import get_effective_rates
from tierbook.functions.cells import parse_number
from tierbook.functions.money import RATE_TYPE
from tierbook.operators.joins import lookup_join, union_all
from tierbook.operators.staging import materialize
from tierbook.portfolio.uploads import (
    ValidationRule,
    build_header_findings,
    get_latest_valid_uploads,
    validate_rows,
    read_upload_rows,
)
from tierbook.statements.sheets import Layout, Sheets, drop_empty_rows

SHEET = Layout(
    "rate_sheet",
    header_row=0,
    columns={
        "Sales Rep Name": "sales_rep",
        "Rep Category": "rep_category",
        "Commission tier 1 rate": "tier1_rate",
        "Commission tier 2 rate": "tier2_rate",
    },
    optional=("Rep Category",),
)

COLUMNS = tuple(SHEET.columns.values())

_RATE_COLUMNS = ("tier1_rate", "tier2_rate")


def _is_out_of_range(column: str) -> Column:
    in_range = parse_number(column, "decimal(38,35)").between(0, 100)
    return F.isnotnull(column) & ~F.coalesce(in_range, F.lit(False))


def validate_sheets(sheets: Sheets) -> DataFrame:
    """Return blocking findings for rate sheets: missing headers, blanks, duplicate reps and rates outside 0 to 100."""
    rows = drop_empty_rows(sheets.data_rows(SHEET))
    entry_keys = ["upload_id", "sales_rep"]
    entry_counts = rows.groupBy(*entry_keys).agg(
        F.min("row_no").alias("first_row"), F.count("*").alias("entries")
    )
    rules: list[ValidationRule] = [
        *[
            (header, "blank", F.isnull(SHEET.columns[header]))
            for header in SHEET.required
        ],
        *[
            (header, "bad_rate", _is_out_of_range(name))
            for header, name in SHEET.columns.items()
            if name in _RATE_COLUMNS
        ],
        ("Sales Rep Name", "repeated", F.col("row_no") > F.col("first_row")),
    ]
    return union_all(
        [
            build_header_findings(sheets.uploads, F.col("missing"), "missing_column"),
            validate_rows(
                lookup_join(
                    rows, entry_counts.filter(F.col("entries") > 1), entry_keys
                ),
                rules,
            ),
        ]
    )


def parse_entries(rows: DataFrame) -> DataFrame:
    """Parse the rates of validated sheets as multipliers, without dividing by 100."""
    return rows.withColumns(
        {name: parse_number(name, RATE_TYPE) for name in _RATE_COLUMNS}
    )


def preview_effective_rates(sheets: Sheets, rates: DataFrame) -> DataFrame:
    """Preview the result of `get_effective_rates` with the uploaded sheets applied, without saving them.

    For duplicate rep names, the first entry of the lowest office ID takes precedence.
    """
    latest_uploads = materialize(
        get_latest_valid_uploads(sheets, validate_sheets(sheets)), "rate-sheets"
    )
    retained_rates = lookup_join(
        rates, latest_uploads, "office_id", "left_anti"
    ).withColumnRenamed("rate_id", "entry")
    uploaded_rates = parse_entries(
        read_upload_rows(sheets, SHEET, latest_uploads)
    ).withColumnRenamed("row_no", "entry")
    entries = union_all(
        rows.select("office_id", "entry", *COLUMNS)
        for rows in (retained_rates, uploaded_rates)
    )
    return get_effective_rates(entries, F.struct("office_id", "entry"))
