"""Line-level deduplication: keep long boilerplate lines shared by many documents in only one of them.

`dedup_lines` processes a full corpus. For incremental processing, pass each new batch's `compute_line_hashes` output
to `LineIndex.add` and then call `drop_indexed_lines`; earlier documents are never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.llm.columns import (
    ASCII_WHITESPACE,
    ascii_lower,
    let,
    pack_rows,
    row_key,
    text_or_empty,
    merge_join_decisions,
)
from tierbook.llm.line_index import LineIndex
from tierbook.operators.joins import lookup_join
from tierbook.operators.staging import materialize, scratch_folder

MIN_CHARS = 40
MIN_DOCS = 5


def compute_line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return `(doc_id, row_key, line_no, line_hash)` for each normalized line of at least `min_chars` code points.

    Normalization trims ASCII whitespace and lowercases A to Z. The hash is 128 bits because 64-bit hashes would
    collide in a large corpus.
    """

    def hash_line(trimmed: Column) -> Column:
        return F.when(
            F.length(trimmed) >= min_chars,
            F.unhex(F.substring(F.sha2(ascii_lower(trimmed), 256), 1, 32)),
        )

    hashes = F.transform(
        F.split(text_or_empty(), "\n"),
        lambda line: let(F.btrim(line, F.lit(ASCII_WHITESPACE)), hash_line),
    )
    lines = docs.select(
        "doc_id", row_key(), F.posexplode(hashes).alias("line_no", "line_hash")
    )
    return lines.filter(F.isnotnull("line_hash"))


def drop_indexed_lines(
    docs: DataFrame, lines: DataFrame, index: LineIndex, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Drop the `lines` that `index` records in at least `min_docs` documents, except from their owner document.

    Returns one row per input row: the input as the struct `row`, `n_lines`, sorted `dropped_lines` and `kept_text`.
    """
    frequent_lines = materialize(
        index.totals().filter(F.col("n_docs") >= min_docs).drop("n_docs"),
        "frequent-lines",
    )
    lines_to_drop = (
        lookup_join(
            lines,
            frequent_lines,
            "line_hash",
            "left_semi",
            where=~F.col("doc_id").eqNullSafe(F.col("owner")),
        )
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("line_no")).alias("dropped_lines"))
    )

    def rebuild_text(all_lines: Column) -> Column:
        kept_line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "dropped_lines"
        )
        return F.array_join(
            F.transform(kept_line_numbers, lambda line_no: all_lines[line_no]), "\n"
        )

    text = F.col("row.text")
    return merge_join_decisions(
        pack_rows(docs, row_key()), materialize(lines_to_drop, "dropped-lines")
    ).select(
        "row",
        F.size(F.split(F.coalesce(text, F.lit("")), "\n"))
        .cast("long")
        .alias("n_lines"),
        F.coalesce("dropped_lines", F.array()).alias("dropped_lines"),
        F.when(F.isnull("dropped_lines"), text)
        .otherwise(let(F.split(text, "\n"), rebuild_text))
        .alias("kept_text"),
    )


def _assign_batch_number(docs: DataFrame, batches: int) -> Column:
    """Split ids into roughly equal batches, largest ids first. The exact boundaries don't affect deduplication."""
    bounds = docs.select("doc_id").approxQuantile(
        "doc_id", [i / batches for i in range(batches)], 0.01
    )[1:]
    return sum(
        (
            F.when(F.col("doc_id") < int(bound), 1).otherwise(0)
            for bound in bounds
            if abs(bound) < 2**63
        ),
        F.lit(0),
    )


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    batches: int = 4,
) -> DataFrame:
    """Deduplicate lines found in at least `min_docs` documents; the one with the largest id keeps all its copies.

    Documents are added to a new index in `batches` by descending id, so the first batch to contain a line has its
    largest id. The output is that of `drop_indexed_lines`. Null or empty text counts as one line and is unchanged.
    Rows with the same id count as one document. Rows with a null id aren't counted, but still have frequent lines
    removed. Long texts aren't truncated, empty input returns no rows, and extra columns are preserved in `row`.
    """
    spark = docs.sparkSession
    batched_lines = compute_line_hashes(docs, min_chars).withColumn(
        "batch_no", _assign_batch_number(docs, batches)
    )
    lines = materialize(batched_lines, "line-hashes", partition_by=["batch_no"])
    index = LineIndex(spark, scratch_folder(spark, "line-index"))
    for batch_no in range(batches):
        index.add(batch_no, lines.filter(F.col("batch_no") == batch_no))
    return drop_indexed_lines(docs, lines, index, min_docs)


def drop_frequent_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Return all rows of `docs` with `dedup_lines` applied, updating `n_chars` (if present) where the text changed."""
    row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        new_length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.size("dropped_lines") > 0, new_length).otherwise(
                F.col("row.n_chars")
            ),
        )
    return (
        dedup_lines(docs, min_chars, min_docs).select(row.alias("row")).select("row.*")
    )
