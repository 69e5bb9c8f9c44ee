"""Remove long duplicate substrings from a corpus using a sharded suffix array.

Suffixes that share a long prefix have the same anchor (see `segments`), so the corpus's suffix array can be sharded
by anchor. Each shard is highly repetitive, which suits prefix-free parsing. Identical segments are counted and
deduplicated before any text is shuffled, so a group of duplicates costs the same as a single copy.
If an anchor has too much distinct text for one task, its segments are split again using longer anchors.

Duplicate word sequences are found with the same algorithm, using word hashes as the symbols.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tierbook.llm.columns import row_key, text_or_empty, merge_join_decisions
from tierbook.llm.prefix_free import PrefixFreeParse
from tierbook.llm.segments import split_into_segments
from tierbook.llm.shipping import ship_library
from tierbook.llm.spans import merge_spans
from tierbook.operators.joins import lookup_join, union_all
from tierbook.operators.staging import materialize
from tierbook.session import changed_settings

MIN_BYTES = 400
PASSAGE_WORDS = 51
SHARD_BYTES = 1 << 20

_FIRST_ANCHOR_BYTES = 64
_FIRST_ANCHOR_WORDS = 10
_SLACK_DIVISOR = 20
_WORD_HASH_DTYPE = np.dtype("<u4")

# Every step is materialized to a table, so its shuffle files can be cleaned up immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_REMAINDER_TYPE = pa.struct([("spans", _SPANS_TYPE), ("kept", pa.binary())])


def _find_candidate_segments(
    pieces: DataFrame, length: int, slack: int, symbol_bytes: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once, since only those can contain a duplicate.

    A run of identical segments counts as two `copies`.
    """
    segments = materialize(
        split_into_segments(pieces, length, slack, symbol_bytes), "segments"
    )
    segments = segments.withColumn(
        "copies", F.when(F.col("reach") > F.col("stop"), 2).otherwise(1)
    )
    repeated_anchors = (
        segments.groupBy("anchor").agg(F.sum("copies").alias("uses")).where("uses > 1")
    )
    return materialize(
        lookup_join(segments, repeated_anchors, "anchor", "left_semi"),
        "shared-segments",
    )


def _find_anchor_collisions(
    distinct_segments: DataFrame, pieces: DataFrame, symbol_bytes: int
) -> DataFrame:
    """Extract distinct segments that share an `anchor` as new pieces, with the anchor's total bytes as `load`."""
    segment_bytes = (F.col("example.stop") - F.col("example.start")) * symbol_bytes
    anchor_sizes = (
        distinct_segments.groupBy("anchor")
        .agg(F.count("*").alias("rivals"), F.sum(segment_bytes).alias("load"))
        .where("rivals > 1")
    )
    segments_by_piece = (
        lookup_join(distinct_segments, anchor_sizes, "anchor", "inner")
        .groupBy(F.col("example.piece").alias("piece"))
        .agg(
            F.collect_list(
                F.struct("anchor", "load", "example.start", "example.stop")
            ).alias("wanted")
        )
    )

    def extract_segment(segment: Column) -> Column:
        piece = F.col("piece").withField(
            "offset", F.col("piece.offset") + segment.start
        )
        start = segment.start * symbol_bytes
        stop = segment.stop * symbol_bytes
        text = F.substring("bytes", (start + 1).cast("int"), (stop - start).cast("int"))
        return F.struct(
            piece.alias("piece"),
            text.alias("bytes"),
            segment.anchor.alias("anchor"),
            segment.load.alias("load"),
        )

    joined = merge_join_decisions(
        pieces.select("piece", "bytes"),
        materialize(segments_by_piece, "wanted-segments"),
        "piece",
        "inner",
    )
    return materialize(
        joined.select(F.inline(F.transform("wanted", extract_segment))),
        "rival-segments",
    )


def _find_repeats_in_shards(
    length: int, shard_bytes: int, symbol_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack rows into shards of less than twice `shard_bytes` and yield the repeated spans in each.

    Each input row lists the pieces for one anchor.
    """
    for batch in batches:
        shard_ids = np.cumsum(batch["load"].to_numpy()) // shard_bytes
        shard_starts = np.unique(shard_ids, return_index=True)[1].tolist()
        for shard_start, shard_stop in zip(
            shard_starts, [*shard_starts[1:], len(batch)]
        ):
            pieces, texts = pc.list_flatten(
                batch["pieces"][shard_start:shard_stop]
            ).flatten()
            if spans := list(
                PrefixFreeParse(
                    texts.to_pylist(), symbol_bytes=symbol_bytes
                ).repeated_spans(length)
            ):
                piece_indices, starts, stops = map(pa.array, zip(*spans))
                yield pa.record_batch(
                    [pieces.take(piece_indices), starts, stops],
                    ["piece", "start", "stop"],
                )


def _find_repeats_by_sorting(
    collisions: DataFrame, length: int, shard_bytes: int, symbol_bytes: int
) -> DataFrame:
    pieces_by_anchor = collisions.groupBy("anchor", "load").agg(
        F.collect_set(F.struct("piece", "bytes")).alias("pieces")
    )
    schema = f"piece {collisions.schema['piece'].dataType.simpleString()}, start bigint, stop bigint"
    return pieces_by_anchor.mapInArrow(
        partial(_find_repeats_in_shards, length, shard_bytes, symbol_bytes), schema
    )


def _find_repeated_spans(
    pieces: DataFrame, length: int, slack: int, shard_bytes: int, symbol_bytes: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of `piece`, `start` and `stop` that together cover exactly the duplicate substrings.

    At zero slack, each segment is a single substring anchored by its own hash, so no oversized anchors remain.
    """
    candidates = _find_candidate_segments(pieces, length, slack, symbol_bytes)
    distinct_segments = candidates.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("total"),
        F.min(F.struct("piece", "start", "stop")).alias("example"),
    )
    distinct_segments = materialize(distinct_segments, "distinct-segments")
    exact_duplicates = lookup_join(
        candidates,
        distinct_segments.where("total > 1").select("digest"),
        "digest",
        "left_semi",
    )
    yield exact_duplicates.select("piece", "start", F.col("reach").alias("stop"))

    collisions = _find_anchor_collisions(distinct_segments, pieces, symbol_bytes)
    is_oversized = F.col("load") > shard_bytes if slack else F.lit(False)
    yield _find_repeats_by_sorting(
        collisions.where(~is_oversized), length, shard_bytes, symbol_bytes
    )
    if not collisions.where(is_oversized).isEmpty():
        yield from _find_repeated_spans(
            collisions.where(is_oversized),
            length,
            slack // _SLACK_DIVISOR,
            shard_bytes,
            symbol_bytes,
        )


def _collect_duplicate_spans(
    texts: DataFrame,
    length: int,
    anchor_length: int,
    shard_bytes: int,
    symbol_bytes: int = 1,
) -> DataFrame:
    """Collect the spans of duplicate `length`-symbol substrings of `bytes` into a `cover` array per `row_key`.

    Spans may overlap. Rows without duplicates are omitted.
    """
    pieces = texts.select(
        F.struct("row_key", F.lit(0).cast("long").alias("offset")).alias("piece"),
        "bytes",
    )
    with changed_settings(texts.sparkSession, _SHUFFLE_CLEANUP_CONF):
        repeats = union_all(
            _find_repeated_spans(
                pieces,
                length,
                max(length - anchor_length, 0),
                shard_bytes,
                symbol_bytes,
            )
        )
        span = F.array(
            F.col("piece.offset") + F.col("start"),
            F.col("piece.offset") + F.col("stop"),
        )
        spans_by_row = repeats.groupBy(F.col("piece.row_key").alias("row_key")).agg(
            F.collect_set(span).alias("cover")
        )
        return materialize(spans_by_row, "repeated-spans")


def _hash_words(texts: pa.Array) -> pa.Array:
    hash_arrays = (
        np.fromiter(map(xxhash.xxh32_intdigest, text.as_py().split()), _WORD_HASH_DTYPE)
        for text in texts
    )
    return pa.array([hashes.tobytes() for hashes in hash_arrays], pa.binary())


def _merged(covers: pa.Array) -> pa.Array:
    return pa.array(
        [merge_spans(map(tuple, cover.as_py() or [])) for cover in covers], _SPANS_TYPE
    )


def _remove_spans(texts: pa.Array, covers: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes | None, cover: list[list[int]] | None) -> tuple:
        if cover is None:
            return [], None
        spans = merge_spans(map(tuple, cover))
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        return spans, b"".join(
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        )

    return pa.array(
        [
            remove_from_text(text.as_py(), cover.as_py())
            for text, cover in zip(texts, covers)
        ],
        _REMAINDER_TYPE,
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, even if they overlap or are in the same document. Matches never cross document
    boundaries. For each input row, returns `doc_id`, `n_bytes`, the removed `spans` as merged half-open byte ranges,
    and the `kept` bytes. Removal may split a multibyte character; use `make_valid_utf8` to repair the result.
    Null text is treated as empty, texts shorter than `min_bytes` are unchanged, and a duplicate row counts as another
    occurrence. Each task needs about 200 times `shard_bytes` of memory. Null IDs are preserved, long texts are not
    truncated, empty input returns no rows, and extra columns are ignored.

    A passage of many short words can be shorter than `min_bytes`. Setting `passage_words` appends a `passages`
    column of merged half-open word ranges covering every duplicate sequence of that many words. Words are split on
    any run of ASCII whitespace and compared by 32-bit hash. Passages are only reported and do not affect what is
    removed.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be positive")
    ship_library(docs.sparkSession)
    texts = docs.select(row_key(), text_or_empty().cast("binary").alias("bytes"))
    with_spans = merge_join_decisions(
        texts,
        _collect_duplicate_spans(texts, min_bytes, _FIRST_ANCHOR_BYTES, shard_bytes),
    )
    passage_columns = {}
    if passage_words is not None:
        word_hashes = texts.withColumn(
            "bytes", F.arrow_udf(_hash_words, "binary")("bytes")
        )
        word_spans = _collect_duplicate_spans(
            word_hashes,
            passage_words,
            _FIRST_ANCHOR_WORDS,
            shard_bytes,
            _WORD_HASH_DTYPE.itemsize,
        )
        with_spans = merge_join_decisions(
            with_spans, word_spans.withColumnRenamed("cover", "word_cover")
        )
        passage_columns = {
            "passages": F.arrow_udf(_merged, from_arrow_type(_SPANS_TYPE))("word_cover")
        }
    # Only serialize texts to the Python worker if they have spans to remove.
    affected_text = F.when(F.isnotnull("cover"), F.col("bytes"))
    remainder = F.arrow_udf(_remove_spans, from_arrow_type(_REMAINDER_TYPE))(
        affected_text, "cover"
    )
    return (
        with_spans.withColumns(passage_columns)
        .select(
            "row_key.doc_id", "bytes", F.inline(F.array(remainder)), *passage_columns
        )
        .selectExpr(
            "doc_id",
            "bigint(length(bytes)) AS n_bytes",
            "spans",
            "coalesce(kept, bytes) AS kept",
            *passage_columns,
        )
    )
