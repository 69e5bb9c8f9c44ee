"""Shared helpers for validating uploaded setup sheets and replacing an office's rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.operators.joins import lookup_join
from tierbook.operators.ordered import number_rows
from tierbook.statements.sheets import Layout, Sheets, drop_empty_rows, upload_sort_key

# (column header, rule name, condition that is true when a row violates the rule)
ValidationRule = tuple[str, str, Column]


def build_header_findings(uploads: DataFrame, headers: Column, rule: str) -> DataFrame:
    """Return a finding on the first sheet row for each of an upload's offending `headers`."""
    first_row = F.lit(1).cast("bigint").alias("sheet_row")
    return uploads.select(
        "upload_id",
        first_row,
        F.explode(headers).alias("column_name"),
        F.lit(rule).alias("rule"),
    )


def validate_rows(rows: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return one finding per rule violation, with the 1-based spreadsheet row number."""
    violations = [
        F.when(
            condition,
            F.struct(F.lit(header).alias("column_name"), F.lit(rule).alias("rule")),
        )
        for header, rule, condition in rules
    ]
    sheet_row = (F.col("row_no") + 1).alias("sheet_row")
    return rows.select(
        "upload_id", sheet_row, F.inline(F.array_compact(F.array(*violations)))
    )


def get_latest_uploads(uploads: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest `upload_id` for each combination of `keys`."""
    return uploads.groupBy(*keys).agg(
        F.max_by("upload_id", upload_sort_key()).alias("upload_id")
    )


def get_latest_valid_uploads(sheets: Sheets, findings: DataFrame) -> DataFrame:
    """Return each office's latest upload without findings, as `(office_id, upload_id)`."""
    valid_uploads = sheets.uploads.join(
        findings.select("upload_id").distinct(), "upload_id", "left_anti"
    )
    return get_latest_uploads(valid_uploads, ["office_id"])


def read_upload_rows(sheets: Sheets, layout: Layout, uploads: DataFrame) -> DataFrame:
    """Read the non-empty data rows of the given uploads."""
    return lookup_join(
        drop_empty_rows(sheets.data_rows(layout)),
        uploads.select("upload_id"),
        "upload_id",
        "left_semi",
    )


def number_rows_by_office(
    rows: DataFrame, order_column: str, columns: Sequence[str]
) -> DataFrame:
    """Select `columns` with each row's `position` within its office and its `upload_id` (null if not uploaded)."""
    if "upload_id" not in rows.columns:
        rows = rows.withColumn("upload_id", F.lit(None).cast("bigint"))
    numbered = number_rows(
        rows.select("office_id", order_column, "upload_id", *columns),
        ["office_id"],
        [order_column],
    )
    return numbered.select("office_id", "position", "upload_id", *columns)
