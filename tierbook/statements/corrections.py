"""Apply manual edits (updates, inserts and deletes) to statement lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierbook.operators.joins import lookup_join
from tierbook.operators.staging import materialize
from tierbook.statements.batch import LINE_KEY
from tierbook.statements.sheets import UPLOAD_CONTEXT_COLUMNS

EDITED_FIELDS = (
    "sales_rep",
    "product_line",
    "customer_key",
    "rev_date",
    "sales_amount",
    "revenue_amount",
)


def compact_edits(edits: DataFrame) -> DataFrame:
    """Compact the edits into one current correction per line. Supports batch and streaming DataFrames.

    Edits are deduplicated by ID in case of redelivery, and ordered by time, then ID. Each field takes its
    latest non-null value, and the latest edit determines whether the line is `deleted`.
    """
    sort_key = F.struct("edited_at", "edit_id")
    return (
        edits.dropDuplicates(["edit_id"])
        .groupBy(*LINE_KEY)
        .agg(
            F.max_by("deleted", sort_key).alias("deleted"),
            *[
                F.max_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)
                for name in EDITED_FIELDS
            ],
            F.max_by("edit_id", sort_key).alias("last_edit_id"),
            F.count("*").alias("edit_count"),
        )
    )


def merge_edits(lines: DataFrame, uploads: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert `edits` into the cleaned lines of `uploads` in one pass and materialize the result.

    Edited values are used as is, without rerunning lookups. `correction` indicates whether a line was `added`
    or `edited`. Lines flagged as `deleted` are retained with their `loaded_rep`, since validation also checks them.
    """
    merge_columns = (*UPLOAD_CONTEXT_COLUMNS, *EDITED_FIELDS)
    corrections = lookup_join(
        compact_edits(edits),
        uploads.select("upload_id", *UPLOAD_CONTEXT_COLUMNS),
        "upload_id",
        "inner",
    )
    status_columns = {
        "correction": F.when(F.isnull("edit"), "none")
        .when(F.col("loaded"), "edited")
        .otherwise("added"),
        "deleted": F.col("edit.deleted").eqNullSafe(True),
    }
    merged_lines = (
        lines.withColumns({"loaded": F.lit(True), "loaded_rep": F.col("sales_rep")})
        .join(
            corrections.select(
                *LINE_KEY, F.struct("deleted", *merge_columns).alias("edit")
            ),
            list(LINE_KEY),
            "full",
        )
        .withColumns(
            {name: F.coalesce(f"edit.{name}", name) for name in merge_columns}
            | status_columns
        )
    )
    return materialize(merged_lines.drop("edit"), "corrected-lines")


def filter_corrected_lines(merged_lines: DataFrame) -> DataFrame:
    """Filter the output of `merge_edits`, dropping deleted lines and lines added to uploads with no loaded lines."""
    loaded_uploads = merged_lines.filter("loaded").select("upload_id").distinct()
    return lookup_join(
        merged_lines.filter("NOT deleted"), loaded_uploads, "upload_id", "left_semi"
    )
