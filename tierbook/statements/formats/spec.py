"""The specification that jobs use to process a statement format."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tierbook.portfolio.attribution import TerritoryRule
from tierbook.statements.sheets import Layout


@dataclass(frozen=True)
class StatementFormat:
    """Parsing, column mapping and validation rules for one vendor statement format.

    Attributes:
        layout: The sheet's header layout.
        clean: Converts the layout's data rows into typed records.
        columns: The columns of a loaded record, after `upload_id`, `row_no` and `comm_period`.
        product_line: The product line of all records, or None to look it up by their `service_line`.
        line_columns: Maps each column of the common line schema to its source record column.
            `rev_date`, `sales_rep` and `product_line` always come from columns of the same name.
        own_types: The data types of the non-string record columns that are not used to calculate commission.
        hashed: The record columns that make up the row hash, in order.
        source: The source that the statements belong to, if it differs from the layout name.
        ordered: Whether parsing depends on neighbouring rows; if so, `clean` also receives a `RowOrder`.
        territory: The rep lookup rule; None if the statement names the rep or the rep is entered manually.
        checked: The columns to report blank values for; None for all columns.
        bad_date: Builds an expression that returns a data row's date text if that date should reject the whole upload.
    """

    layout: Layout
    clean: Callable[..., DataFrame]
    columns: list[str]
    product_line: str | None
    line_columns: Mapping[str, str]
    own_types: Mapping[str, str]
    hashed: list[str]
    source: str | None = None
    ordered: bool = False
    territory: TerritoryRule | None = None
    checked: list[str] | None = None
    bad_date: Callable[[], Column] | None = None

    @property
    def name(self) -> str:
        return self.layout.name
