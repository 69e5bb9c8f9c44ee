"""Column expressions and row helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.operators.joins import lookup_join

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark re-evaluates an expression at every use, and once per element inside higher-order array functions, which
    makes processing long texts quadratic. Binding the value to a lambda variable avoids the re-evaluation.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def tokenize_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_ngram(words: Column, start: Column, ngram_size: int) -> Column:
    """Join up to `ngram_size` words from index `start` with spaces. Avoids `slice`, which copies the array each time."""
    return F.concat_ws(
        " ", *[F.get(words, start + offset) for offset in range(ngram_size)]
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII input uses `lower`, which is equivalent and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def row_key() -> Column:
    """Build a `row_key` that distinguishes documents even with null or duplicate IDs. Sorts by ID, nulls last."""
    key_fields = (
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    return F.struct(*key_fields).alias("row_key")


def pack_rows(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` and nest the input in a `row` struct to avoid name collisions with intermediate columns."""
    return docs.select(*columns, F.struct("*").alias("row"))


def merge_join_decisions(
    docs: DataFrame, decisions: DataFrame, on: str = "row_key", how: str = "left"
) -> DataFrame:
    """Join documents to their `decisions`, forcing a sort-merge join regardless of size.

    `decisions` grows with the corpus and compresses so well that Spark would otherwise broadcast it even when its
    in-memory size far exceeds the broadcast threshold.
    """
    return lookup_join(docs, decisions.hint("merge"), on, how)
