"""Data quality reports that help an office troubleshoot its statements. None of them blocks an upload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierbook.functions.cells import parse_date, parse_money
from tierbook.functions.money import as_total
from tierbook.functions.text import clean_text, trimmed
from tierbook.operators.joins import salted_lookup_join, filter_not_null
from tierbook.operators.ordered import (
    RowOrder,
    number_rows,
    with_running_totals,
    with_neighbours,
)
from tierbook.operators.staging import materialize
from tierbook.statements.batch import LINE_KEY, StatementBatch
from tierbook.statements.formats import FORMATS, grouped, ledger
from tierbook.statements.formats.spec import StatementFormat
from tierbook.statements.sheets import (
    Layout,
    Sheets,
    drop_empty_rows,
    find_header_candidates,
    build_layout_spec_map,
    read_headers,
)

LAYOUTS_WITH_HEADERS = [
    fmt.layout for fmt in FORMATS.values() if fmt.layout.header_row is not None
]


def find_layout_mismatches(uploads: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each statement's missing required headers and the alphabetically first layout that it matches."""
    matching_layouts = F.map_filter(
        build_layout_spec_map(LAYOUTS_WITH_HEADERS),
        lambda _, spec: (spec.header_row == F.col("header_row"))
        & (F.size(F.array_except(spec.required, "header")) == 0),
    )
    first_match = (
        find_header_candidates(rows, LAYOUTS_WITH_HEADERS)
        .withColumn("header", F.transform("cells", trimmed))
        .select("upload_id", F.explode(F.map_keys(matching_layouts)).alias("fit"))
        .groupBy("upload_id")
        .agg(F.min("fit").alias("fits_layout"))
    )
    return (
        read_headers(uploads, rows, LAYOUTS_WITH_HEADERS)
        .join(first_match, "upload_id", "left")
        .select(
            "upload_id",
            "layout",
            F.explode("missing").alias("column_name"),
            "fits_layout",
        )
    )


def find_records_with_blanks(batch: StatementBatch) -> DataFrame:
    """Find cleaned records with nulls in their format's checked columns, and list those columns."""

    def select_blank_columns(
        statement: StatementFormat, records: DataFrame
    ) -> DataFrame:
        checked_columns = sorted(
            ["comm_period", *(statement.checked or statement.columns)]
        )
        null_checks = ", ".join(
            f"if({name} IS NULL, '{name}', NULL)" for name in checked_columns
        )
        return records.selectExpr(
            *LINE_KEY,
            f"'{statement.name}' AS layout",
            f"array_compact(array({null_checks})) AS blank_columns",
        )

    return batch.gather(select_blank_columns).filter(F.size("blank_columns") > 0)


def find_nonpositive_ledger_lines(sheets: Sheets) -> DataFrame:
    """Return the ledger lines whose amount is `negative`, `zero` or `unreadable` (treated as zero)."""
    reason = (
        F.when(F.col("amount_line") < 0, "negative")
        .when(parse_money("amount_cell").isNull(), "unreadable")
        .otherwise("zero")
    )
    return (
        ledger.clean(sheets.data_rows(ledger.LAYOUT))
        .filter(F.col("amount_line") <= 0)
        .select(
            *LINE_KEY,
            "num",
            "customer",
            "transaction_type",
            "amount_line",
            reason.alias("reason"),
        )
    )


def profile_columns(
    uploads: DataFrame, rows: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    """Count the blank, money and date cells in every named column of the uploads that use `layouts`."""
    header = F.col("header")
    names = F.array_remove(F.array_distinct(F.array_compact(header)), "")
    columns = F.transform(
        names,
        lambda name: F.struct(
            name.alias("column_name"), F.array_position(header, name).alias("place")
        ),
    )
    headers = read_headers(uploads, rows, layouts).select(
        "upload_id", "layout", "header_row", columns.alias("columns")
    )
    below_header = F.col("row_no") > F.col("header_row")
    cells = (
        salted_lookup_join(
            rows,
            materialize(headers, "headers"),
            ["upload_id"],
            "inner",
            where=below_header,
        )
        .select("layout", "upload_id", "cells", F.inline("columns"))
        .withColumn("cell", F.try_element_at("cells", F.col("place").cast("int")))
        .withColumn("cell", clean_text("cell"))
    )
    counts = {
        "cell_count": F.count("*"),
        "blank_count": F.count_if(F.isnull("cell")),
        "money_count": F.count(parse_money("cell")),
        "date_count": F.count(parse_date("cell")),
    }
    return (
        cells.groupBy("layout", "column_name", "upload_id")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.max(F.length("cell")).alias("longest"),
        )
        .groupBy("layout", "column_name")
        .agg(
            F.count("*").alias("upload_count"),
            *[F.sum(name).alias(name) for name in counts],
            F.zeroifnull(F.max("longest")).alias("max_length"),
        )
    )


def reconcile_total_rows(sheets: Sheets) -> DataFrame:
    """Reconcile each total row in the grouped statements against its detail lines.

    A grand total covers all preceding lines; a customer total covers the lines since the previous total row.
    """
    rows = drop_empty_rows(sheets.data_rows(grouped.LAYOUT)).select(
        *LINE_KEY,
        grouped.classify_total_row().alias("level"),
        parse_money("invoice_total").alias("printed_sales"),
        parse_money("total_rep_due").alias("printed_revenue"),
    )
    order = sheets.order(grouped.LAYOUT)
    is_detail = F.isnull("level")
    measures = {
        "lines": is_detail.cast("int"),
        "sales": F.when(is_detail, F.col("printed_sales")),
        "revenue": F.when(is_detail, F.col("printed_revenue")),
    }
    totals = filter_not_null(with_running_totals(rows, order, measures), "level")
    line_count, sales, revenue = (
        F.col(name)
        - F.zeroifnull(F.when(F.col("level") == "customer", F.col(f"previous.{name}")))
        for name in measures
    )
    return with_neighbours(totals, order, list(measures), {"previous": -1}).select(
        *LINE_KEY,
        "level",
        line_count.alias("line_count"),
        as_total(sales).alias("line_sales"),
        as_total(revenue).alias("line_revenue"),
        "printed_sales",
        "printed_revenue",
        (
            sales.eqNullSafe(F.col("printed_sales"))
            & revenue.eqNullSafe(F.col("printed_revenue"))
        ).alias("agrees"),
    )


def diff_upload_versions(batch: StatementBatch) -> DataFrame:
    """Return the lines whose occurrence count differs between an upload and the statement's previous version.

    Non-empty uploads are versions of the same statement if their office, layout, file name and period match.
    """
    lines = materialize(batch.lines(), "lines")
    statement_key = ("office_id", "layout", "file_name", "comm_period")
    loaded_uploads = batch.sheets.uploads.join(
        lines.select("upload_id").distinct(), "upload_id"
    )
    order_by = ["uploaded_at", "upload_id"]
    versions = number_rows(
        loaded_uploads.select(*statement_key, *order_by),
        statement_key,
        order_by,
        "version",
    )
    adjacent_versions = with_neighbours(
        versions,
        RowOrder(statement_key, "version"),
        ["upload_id"],
        {"previous": -1, "next": 1},
    ).selectExpr(
        "upload_id", "previous.upload_id AS previous", "next.upload_id AS next"
    )
    # Each line is part of up to two comparisons: with the previous version and with the next.
    comparisons = F.expr("stack(2, upload_id, previous, true, next, upload_id, false)")
    diff_columns = ("customer_key", "rev_date", "sales_amount", "revenue_amount")
    versioned_uploads = materialize(
        adjacent_versions.dropna(how="all", subset=["previous", "next"]),
        "resent-statements",
    )
    comparison_rows = salted_lookup_join(
        lines, versioned_uploads, ["upload_id"], "inner"
    ).select(*diff_columns, comparisons.alias("upload_id", "previous_id", "is_after"))
    return (
        filter_not_null(comparison_rows, "upload_id", "previous_id")
        .groupBy("upload_id", "previous_id", *diff_columns)
        .agg(
            F.count_if(~F.col("is_after")).alias("lines_before"),
            F.count_if("is_after").alias("lines_after"),
        )
        .filter(F.col("lines_before") != F.col("lines_after"))
    )
