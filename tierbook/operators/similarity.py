"""Fuzzy string matching within an edit distance of two, without a cross join."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.operators.joins import lookup_join

MAX_EDIT_DISTANCE = 2

_NUM_SEGMENTS = 6


def _with_signatures(
    texts: DataFrame, column: str, length_deltas: Sequence[int]
) -> DataFrame:
    """Explode each string over all pairs of omitted segments, hashing the remainder as `signature`.

    Each omitted segment is assumed to have changed in length by one of `length_deltas`. Each combination
    determines the string's original length and therefore its segment boundaries.
    """
    segment_pairs = ", ".join(
        f"struct({first}, {second})"
        for first, second in itertools.combinations(range(_NUM_SEGMENTS), 2)
    )
    first, second, delta1, delta2 = (
        F.col(name) for name in ("first", "second", "grown1", "grown2")
    )
    original_length = F.length(column) - delta1 - delta2

    def segment_start(segment: Column) -> Column:
        return F.floor(segment * original_length / _NUM_SEGMENTS)

    def slice_text(start: Column, stop: Column) -> Column:
        return F.substring(column, (start + 1).cast("int"), (stop - start).cast("int"))

    prefix = slice_text(F.lit(0), segment_start(first))
    middle = slice_text(
        segment_start(first + 1) + delta1, segment_start(second) + delta1
    )
    suffix = slice_text(segment_start(second + 1) + delta1 + delta2, F.length(column))
    return (
        texts.select(
            column, F.expr(f"inline(array({segment_pairs}))").alias("first", "second")
        )
        .withColumn("grown1", F.explode(F.lit(list(length_deltas))))
        .withColumn("grown2", F.explode(F.lit(list(length_deltas))))
        .select(
            column,
            F.xxhash64(original_length, first, second, prefix, middle, suffix).alias(
                "signature"
            ),
        )
    )


def find_fuzzy_matches(queries: DataFrame, known_texts: DataFrame) -> DataFrame:
    """Return every `(query, known, distance)` with a Levenshtein distance of at most 2, with no false negatives.

    Two edits affect at most two of a known string's six segments, so the other four appear unchanged in the
    query. Those four, two thirds of the string, form a signature used as the blocking key. Each known string
    has 15 signatures and each query 135, regardless of length.
    """
    candidates = lookup_join(
        _with_signatures(known_texts.select("known").distinct(), "known", [0]),
        _with_signatures(queries.select("query").distinct(), "query", [-1, 0, 1]),
        "signature",
        "inner",
    )
    distances = candidates.select(
        "query",
        "known",
        F.levenshtein("query", "known", MAX_EDIT_DISTANCE).alias("distance"),
    )
    return distances.filter(F.col("distance") >= 0).distinct()
