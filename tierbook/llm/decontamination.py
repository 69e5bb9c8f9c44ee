"""Detection of benchmark questions and answers in training texts using an Aho-Corasick automaton.

The automaton consumes one word per step, so each text is scanned once regardless of the number of n-grams. Match
positions are word indices that map back to the original text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tierbook.llm.columns import (
    ascii_lower,
    let,
    pack_rows,
    row_key,
    text_or_empty,
    merge_join_decisions,
    word_ngram,
    tokenize_words,
)
from tierbook.llm.shipping import ship_library
from tierbook.llm.spans import merge_spans
from tierbook.operators.joins import union_all
from tierbook.operators.staging import materialize

NGRAM_SIZE = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
MAX_AUTOMATON_BYTES = 256 << 20

# A word is a sequence of characters other than ASCII control characters, whitespace and punctuation.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALISED_BYTES = bytes(
    byte if re.match(_WORD_PATTERN, chr(byte)) else ord(" ") for byte in range(256)
).lower()

# Approximate memory overhead of an n-gram, excluding its text, per word and per benchmark item containing it.
_ENTRY_BYTES = 64

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("start_word", "stop_word", "start", "stop")]
)
_SCAN_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)


class NgramMatcher:
    """An Aho-Corasick matcher over `ngrams`, given as (normalised n-gram, benchmark item IDs) pairs.

    State transitions are searched linearly, so the vocabulary is mapped onto a small alphabet. Each candidate match
    is then verified against the actual words to rule out collisions.
    """

    ALPHABET = [chr(code) for code in range(0x40, 0x80)]
    UNKNOWN = " "

    def __init__(self, ngrams: Iterable[tuple[str, list[str]]]):
        self.items = {ngram.encode(): item_ids for ngram, item_ids in ngrams}
        vocabulary = sorted({word for ngram in self.items for word in ngram.split()})
        self.symbols = {
            word: self.ALPHABET[index % len(self.ALPHABET)]
            for index, word in enumerate(vocabulary)
        }
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for ngram in self.items:
            self.automaton.add_word(self._spelled(ngram.split()))
        self.automaton.make_automaton()

    def _spelled(self, words: list[bytes]) -> str:
        return "".join(map(self.symbols.get, words, repeat(self.UNKNOWN)))

    def scan(self, text: bytes, prior_results: Sequence[dict] = ()) -> dict:
        """Find n-gram matches in `text` and merge them with `prior_results` from other matchers."""
        words = text.translate(_NORMALISED_BYTES).split()
        hits = [
            (span["start_word"], span["stop_word"])
            for result in prior_results
            for span in result["spans"]
        ]
        matched_ngrams = set()
        for end_index, ngram_size in (
            self.automaton.iter(self._spelled(words)) if self.items else ()
        ):
            ngram = b" ".join(words[end_index + 1 - ngram_size : end_index + 1])
            if ngram in self.items:
                matched_ngrams.add(ngram)
                hits.append((end_index + 1 - ngram_size, end_index + 1))
        hits = merge_spans(hits)
        word_offsets = (
            [
                word.span()
                for word in re.finditer(_WORD_PATTERN, text.decode(errors="replace"))
            ]
            if hits
            else []
        )
        item_ids = set().union(
            *map(self.items.get, matched_ngrams),
            *(result["item_ids"] for result in prior_results),
        )
        return {
            "n_words": len(words),
            "n_hit": sum(stop - start for start, stop in hits),
            "item_ids": sorted(item_ids),
            "spans": [
                (start, stop, word_offsets[start][0], word_offsets[stop - 1][1])
                for start, stop in hits
            ],
        }


def extract_benchmark_ngrams(
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = NGRAM_SIZE,
) -> DataFrame:
    """Return the distinct word n-grams (`window`) per `item_id` from `fields`, such as question and answer.

    ASCII letters are lowercased. A field shorter than `ngram_size` words yields one n-gram, and a field that is null or
    has no words yields none. N-grams from items with a null `item_id` still match but report no item ID.
    """

    def build_ngrams(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - ngram_size, F.lit(0)))
        return F.when(
            F.size(words) > 0,
            F.transform(starts, lambda start: word_ngram(words, start, ngram_size)),
        )

    texts = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("text")
    )
    ngrams = texts.select(
        "item_id",
        F.explode(
            let(
                tokenize_words(ascii_lower(text_or_empty()), _WORD_PATTERN),
                build_ngrams,
            )
        ).alias("window"),
    )
    return materialize(ngrams.distinct(), "benchmark-windows")


def _shard_ngrams(ngrams: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition n-grams into the fewest shards whose estimated automaton size is within `max_bytes`."""
    estimated_bytes = (
        F.octet_length("window") + (F.size(F.split("window", " ")) + 1) * _ENTRY_BYTES
    )
    num_shards = max(
        1, math.ceil((ngrams.agg(F.sum(estimated_bytes)).first()[0] or 0) / max_bytes)
    )
    return [
        ngrams.where(
            F.pmod(F.xxhash64("window", "item_id"), F.lit(num_shards)) == shard_id
        )
        for shard_id in range(num_shards)
    ]


def _broadcast_matcher(shard: DataFrame) -> Broadcast:
    ngrams = shard.groupBy("window").agg(F.collect_list("item_id")).collect()
    return shard.sparkSession.sparkContext.broadcast(NgramMatcher(ngrams))


def _with_scan_results(packed_docs: DataFrame, matcher: Broadcast) -> DataFrame:
    """Add the scan result columns. Wrapping the UDF in a generator ensures it is evaluated once per row."""

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array, prior_results: pa.Array) -> pa.Array:
        pairs = zip(texts, prior_results.to_pylist())
        return pa.array(
            [
                matcher.value.scan(text.as_py() or b"", results or ())
                for text, results in pairs
            ],
            _SCAN_RESULT_TYPE,
        )

    return packed_docs.select(
        "row",
        "row_key",
        F.inline(F.array(scan(F.col("row.text").cast("binary"), "earlier"))),
    )


def _scan_documents(
    docs: DataFrame,
    ngrams: DataFrame,
    threshold_percent: float,
    max_automaton_bytes: int,
) -> DataFrame:
    """Scan documents once per n-gram shard and flag contamination. A single shard requires no shuffle of `docs`."""
    ship_library(docs.sparkSession)
    packed_docs = pack_rows(
        docs,
        row_key(),
        F.lit(None).cast(from_arrow_type(pa.list_(_SCAN_RESULT_TYPE))).alias("earlier"),
    )
    *other_shards, last_shard = _shard_ngrams(ngrams, max_automaton_bytes)
    shard_results = []
    for shard in other_shards:
        matcher = _broadcast_matcher(shard)
        shard_results.append(
            materialize(
                _with_scan_results(packed_docs, matcher).where("n_hit > 0").drop("row"),
                "benchmark-hits",
            )
        )
        matcher.destroy()
    if shard_results:
        prior_results = (
            union_all(shard_results)
            .groupBy("row_key")
            .agg(F.collect_set(F.struct(*_SCAN_RESULT_TYPE.names)).alias("earlier"))
        )
        packed_docs = merge_join_decisions(packed_docs.drop("earlier"), prior_results)
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= threshold_percent * F.col("n_words")
    )
    return _with_scan_results(packed_docs, _broadcast_matcher(last_shard)).withColumn(
        "contaminated", is_contaminated
    )


def find_contamination(
    docs: DataFrame,
    ngrams: DataFrame,
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Report the overlap between each row's full text and the n-grams from `extract_benchmark_ngrams`.

    `n_hit` counts the words, out of `n_words`, covered by a matching n-gram. A row is `contaminated` if `n_hit` is
    positive and at least `threshold_percent` percent of `n_words`. `item_ids` are sorted as strings. `spans` are the
    maximal runs of matched words, as half-open ranges of word indices and of code points in the original text.

    Null and empty texts have no words and are never contaminated, and an empty benchmark flags nothing. Duplicate rows
    and rows with null IDs are scanned normally. Empty input returns no rows, and extra columns are ignored.
    """
    return _scan_documents(docs, ngrams, threshold_percent, max_automaton_bytes).select(
        "row.doc_id", *_SCAN_RESULT_TYPE.names, "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    ngrams: DataFrame,
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags as contaminated."""
    return (
        _scan_documents(docs, ngrams, threshold_percent, max_automaton_bytes)
        .where("NOT contaminated")
        .select("row.*")
    )
