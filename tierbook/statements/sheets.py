"""Resolve the columns of uploaded sheets by header name."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.functions.periods import month_number, month_start, make_period
from tierbook.functions.text import WHITESPACE, clean_text_sql, trimmed
from tierbook.operators.joins import salted_lookup_join
from tierbook.operators.ordered import RowOrder
from tierbook.operators.staging import materialize
from tierbook.sources.inputs import Inputs

# Upload metadata attached to every data row.
UPLOAD_CONTEXT_COLUMNS = ("office_id", "source", "layout", "uploaded_at", "comm_period")


@dataclass(frozen=True)
class Layout:
    """A sheet's zero-based header row index and its mapping from headers to column names.

    A layout without a header row maps its columns by position. If `telling_cells` is set, only that many
    leading cells are checked to determine whether a row is empty.
    """

    name: str
    header_row: int | None
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    telling_cells: int | None = None

    @property
    def required(self) -> list[str]:
        return (
            []
            if self.header_row is None
            else [name for name in self.columns if name not in self.optional]
        )


def upload_sort_key() -> Column:
    """Return a sort key that orders uploads by time, breaking ties by ID."""
    return F.struct("uploaded_at", "upload_id")


def build_layout_spec_map(layouts: Sequence[Layout]) -> Column:
    """Build a constant map from layout name to its `header_row`, `telling_cells`, `headers` and `required` headers."""
    specs = {
        layout.name: asdict(layout)
        | {"headers": list(layout.columns), "required": layout.required}
        for layout in layouts
    }
    spec_schema = "header_row bigint, telling_cells int, headers array<string>, required array<string>"
    return F.from_json(F.lit(json.dumps(specs)), f"map<string, struct<{spec_schema}>>")


def find_header_candidates(rows: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return the rows at the header index of any of `layouts`, with `row_no` renamed to `header_row`."""
    header_indexes = sorted({layout.header_row for layout in layouts} - {None})
    return rows.filter(F.col("row_no").isin(header_indexes)).withColumnRenamed(
        "row_no", "header_row"
    )


def read_headers(
    uploads: DataFrame, rows: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    """Return the uploads that use `layouts`, with their periods, `header` and `missing` required headers.

    `positions` holds the zero-based index of each layout column's first matching header, or -1 if none matches.
    """
    uploads_with_spec = (
        uploads.filter(F.col("layout").isin([layout.name for layout in layouts]))
        .withColumn("spec", build_layout_spec_map(layouts)[F.col("layout")])
        .withColumns(
            {
                "comm_period": make_period("period_year", month_number("period_month")),
                "chosen_rev_date": month_start("rev_year", month_number("rev_month")),
                "header_row": F.col("spec.header_row"),
            }
        )
    )
    position_sql = (
        "if(header_row IS NULL, index, int(array_position(header, name)) - 1)"
    )
    return (
        uploads_with_spec.join(
            find_header_candidates(rows, layouts), ["upload_id", "header_row"], "left"
        )
        .withColumn("header", F.transform("cells", trimmed))
        .selectExpr(
            "*",
            "spec.telling_cells",
            "array_except(spec.required, coalesce(header, array())) AS missing",
            f"transform(spec.headers, (name, index) -> {position_sql}) AS positions",
        )
        .drop("spec", "cells")
    )


_UPLOAD_COLUMNS = ("upload_id", *UPLOAD_CONTEXT_COLUMNS, "chosen_rev_date")
_ROW_COLUMNS = (*_UPLOAD_COLUMNS, "row_no", "first_cell", "is_filled", "printed_line")


def _align_cells(rows: DataFrame, uploads: DataFrame, num_columns: int) -> DataFrame:
    """Return the data rows of `uploads`, with the raw value of their layout's n-th column in `cell_<n>`."""
    headers = uploads.select(
        *_UPLOAD_COLUMNS, "header_row", "positions", "telling_cells"
    )
    row_text_sql = "concat_ws(' ', if(telling_cells IS NULL, cells, slice(cells, 1, telling_cells)))"
    is_data_row = F.expr("header_row IS NULL OR row_no > header_row")
    return (
        salted_lookup_join(rows, headers, ["upload_id"], "inner", where=is_data_row)
        .withColumn("first_cell", F.expr(clean_text_sql("get(cells, 0)")))
        .selectExpr(
            "*",
            f"first_cell IS NOT NULL OR trim(LEADING '{WHITESPACE}' FROM {row_text_sql}) != '' AS is_filled",
            f"if(header_row IS NULL, {row_text_sql}, NULL) AS printed_line",
        )
        .selectExpr(
            *_ROW_COLUMNS,
            *[
                f"get(cells, get(positions, {n})) AS cell_{n}"
                for n in range(num_columns)
            ],
        )
    )


class Sheets:
    """The uploads for a set of layouts, with their cells aligned to the layout columns.

    Raw rows are joined to their headers in a single pass, regardless of the number of layouts or downstream
    reads. The result is materialized with one partition per layout. Callers that read the rows only once
    can skip that write with `read_once`.
    """

    def __init__(self, inputs: Inputs, *layouts: Layout, read_once: bool = False):
        rows = inputs["statement_rows"]
        self.uploads = materialize(
            read_headers(inputs["uploads"], rows, layouts), "headers"
        )
        self._aligned = _align_cells(
            rows, self.complete_uploads, max(len(layout.columns) for layout in layouts)
        )
        if not read_once:
            self._aligned = materialize(
                self._aligned, "sheet-rows", ["layout"] if len(layouts) > 1 else []
            )

    @property
    def complete_uploads(self) -> DataFrame:
        return self.uploads.filter("size(missing) = 0")

    def missing_headers(self) -> DataFrame:
        """Return one row per upload and missing required header, with the header in `column_name`."""
        return self.uploads.withColumn("column_name", F.explode("missing"))

    def order(self, layout: Layout) -> RowOrder:
        """Return the row ordering within each upload of `layout`, after checking the data for long sheets."""
        return RowOrder(("upload_id",), "row_no").fitted_to(
            self._aligned.filter(f"layout = '{layout.name}'")
        )

    def data_rows(self, layout: Layout) -> DataFrame:
        """Return the rows below the header in the layout's complete uploads, with cells trimmed and blanks as null.

        Each row has the layout's columns, the `UPLOAD_CONTEXT_COLUMNS`, the untrimmed values in the `raw` struct
        and its `first_cell`. For layouts without a header row, `printed_line` holds the concatenated cells.
        """
        cell_columns = {
            name: f"cell_{index}" for index, name in enumerate(layout.columns.values())
        }
        return self._aligned.filter(f"layout = '{layout.name}'").selectExpr(
            *_ROW_COLUMNS,
            f"struct({', '.join(f'{cell} AS {name}' for name, cell in cell_columns.items())}) AS raw",
            *[
                f"{clean_text_sql(cell)} AS {name}"
                for name, cell in cell_columns.items()
            ],
        )


def drop_empty_rows(rows: DataFrame) -> DataFrame:
    """Keep data rows with at least one non-blank cell, even if it is outside the layout's columns."""
    return rows.filter("is_filled")
