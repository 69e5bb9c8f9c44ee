"""Table extraction from PDF reports based on text coordinates.

Python only extracts the text fragments. Spark groups them into lines per page, detects each page's headers, and
assigns every phrase to a column. Text is never dropped without being reported as unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierbook.operators.joins import lookup_join, union_all, filter_not_null
from tierbook.operators.staging import materialize
from tierbook.sources import pdf_text
from tierbook.sources.files import DecodeResult, decode_files

_PAGE_KEYS = ("file", "page")

# Thresholds as multiples of the font size: the vertical gap that starts a new line, the minimum gap between words,
# the maximum gap within a cell, and the maximum distance between two aligned edges.
_LINE_GAP = 0.5
_WORD_GAP = 0.2
_CELL_GAP = 0.9
_ALIGNMENT_TOLERANCE = 0.3


def _group_into_lines(fragments: DataFrame) -> DataFrame:
    """Group fragments into one row per page `line`, with `phrases` as `(start, stop, size, text)`, left to right."""
    page_window = Window.partitionBy(*_PAGE_KEYS).orderBy(F.desc("y"))
    line_window = Window.partitionBy(*_PAGE_KEYS, "line").orderBy("start")
    text = F.ltrim(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("start", "text")))["text"], ""
        )
    )
    return (
        fragments.withColumn(
            "opens_line",
            F.lag("y").over(page_window) - F.col("y") > F.col("size") * _LINE_GAP,
        )
        .withColumn("line", F.count_if("opens_line").over(page_window))
        .withColumn(
            "gap", (F.col("start") - F.lag("stop").over(line_window)) / F.col("size")
        )
        .withColumn("phrase", F.count_if(F.col("gap") > _CELL_GAP).over(line_window))
        .withColumn(
            "text",
            F.concat(F.when(F.col("gap") >= _WORD_GAP, " ").otherwise(""), "text"),
        )
        .groupBy(*_PAGE_KEYS, "line", "phrase")
        .agg(
            F.min("start").alias("start"),
            *[F.max(name).alias(name) for name in ("stop", "size")],
            text.alias("text"),
        )
        .groupBy(*_PAGE_KEYS, "line")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "stop", "size", "text"))
            ).alias("phrases")
        )
    )


def _detect_page_headers(lines: DataFrame, min_columns: int) -> DataFrame:
    """Return each page's column headers (`headings`) and row offset (`rows_before`).

    A report's header is its first line with at least `min_columns` phrases. A page that doesn't repeat it inherits
    the first header, offset by the difference in left margins (`shift`).
    """
    pages = lines.groupBy(*_PAGE_KEYS).agg(
        F.count("*").alias("rows"),
        F.min(F.col("phrases")[0].start).alias("margin"),
        F.min_by(
            "phrases", F.when(F.size("phrases") >= min_columns, F.col("line"))
        ).alias("headings"),
    )
    file_window = Window.partitionBy("file").orderBy("page")
    page_header = F.when(F.isnotnull("headings"), F.struct("headings", "margin"))
    first_header = F.first(page_header, True).over(
        file_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    resolved_header = F.when(
        F.col("headings.text") == F.col("first.headings.text"), page_header
    ).otherwise(F.col("first"))
    pages_with_headers = pages.withColumn("first", first_header).withColumn(
        "guide", resolved_header
    )
    return pages_with_headers.select(
        *_PAGE_KEYS,
        "guide.headings",
        (F.col("margin") - F.col("guide.margin")).alias("shift"),
        (F.sum("rows").over(file_window) - F.col("rows")).alias("rows_before"),
    )


def _assign_column(phrase: Column) -> Column:
    """Return the index of the header a phrase is left- or right-aligned with, or else the one it overlaps or follows.

    Phrases to the right of the last header are assigned to an extra column.
    """
    start = phrase.start - F.col("shift")
    stop = phrase.stop - F.col("shift")
    alignment_flags = F.transform(
        "headings",
        lambda header: F.least(F.abs(header.start - start), F.abs(header.stop - stop))
        < header.size * _ALIGNMENT_TOLERANCE,
    )
    headers_before_start = F.size(
        F.filter("headings", lambda header: header.stop <= start)
    )
    headers_before_stop = F.size(
        F.filter("headings", lambda header: header.start < stop)
    )
    header_index = F.greatest(
        F.least(headers_before_start, headers_before_stop - 1), F.lit(0)
    )
    fallback_index = F.when(
        headers_before_start == F.size("headings"), headers_before_start
    ).otherwise(header_index)
    return F.coalesce(
        F.nullif(F.array_position(alignment_flags, True), F.lit(0)) - 1, fallback_index
    ).cast("int")


def decode_pdf_tables(
    files: DataFrame, id_column: str, min_columns: int
) -> DecodeResult:
    """Decode the PDF `content` of reports with at least `min_columns` columns into rows of `(id_column, row_no, cells)`.

    Each text line becomes a row with one cell per header, and empty cells are null. `unreadable` lists files that
    can't be decoded or have no detectable columns, as well as each page without text, identified by `page`.
    """
    fragments = decode_files(
        files.select(F.col(id_column).alias("file"), "content"),
        ["file"],
        pdf_text.read_text,
        "page int, start double, stop double, y double, size double, text string",
    )
    lines = materialize(
        _group_into_lines(filter_not_null(fragments.rows, "text")), "printed-lines"
    )
    pages = materialize(_detect_page_headers(lines, min_columns), "printed-pages")

    def build_cell(column_index: Column) -> Column:
        texts = F.filter(
            F.col("phrases.text"),
            lambda _, index: F.col("places")[index] == column_index,
        )
        return F.nullif(F.array_join(texts, " "), F.lit(""))

    last_column_index = F.greatest(F.size("headings") - 1, F.array_max("places"))
    rows = (
        lookup_join(lines, filter_not_null(pages, "headings"), _PAGE_KEYS, "inner")
        .withColumn("places", F.transform("phrases", _assign_column))
        .withColumns(
            {
                "row_no": F.col("rows_before") + F.col("line"),
                "cells": F.sequence(F.lit(0), last_column_index),
            }
        )
        .select(
            F.col("file").alias(id_column),
            "row_no",
            F.transform("cells", build_cell).alias("cells"),
        )
    )
    files_without_table = pages.filter(F.isnull("headings")).select("file").distinct()
    pages_without_text = fragments.rows.filter(F.isnull("text")).select(*_PAGE_KEYS)
    unreadable = [
        fragments.unreadable,
        files_without_table.withColumn(
            "reason", F.lit(f"no line with {min_columns} columns")
        ),
        pages_without_text.withColumn(
            "reason", F.lit("no text on the page; it may be a scanned image")
        ),
    ]
    return DecodeResult(
        rows, union_all(unreadable).withColumnRenamed("file", id_column)
    )
