"""Rule-based quality filtering, with failures recorded in a bitmask.

Text metrics are computed once, and each failed rule sets one bit. The metrics table holds the bitmask and metrics but
no text, so evaluating a new policy or ablating a rule takes bitwise operations on a narrow table, not a corpus scan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.llm.columns import (
    WORD_PATTERN,
    let,
    text_or_empty,
    word_ngram,
    tokenize_words,
)

NGRAM_SIZE = 8

# Failure predicate for each rule, given the metrics struct `m`. A rule's position determines its bit in persisted
# bitmasks, so new rules must be added at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_few_words": lambda m: m.n_words < 20,
    "repeated_windows": lambda m: 100 * m.n_repeat_words > 30 * m.n_words,
    "many_symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "repeated_lines": lambda m: 2 * m.n_dup_lines > m.n_lines,
    "odd_word_length": lambda m: (m.word_chars < 2 * m.n_words)
    | (m.word_chars > 15 * m.n_words),
    "few_letters": lambda m: 2 * m.n_letters < m.word_chars,
    "mostly_capitals": lambda m: 2 * m.n_capitals > m.n_letters,
    "bullet_list": lambda m: 10 * m.n_bullet_lines > 9 * m.n_lines,
    "cut_off_lines": lambda m: 10 * m.n_cut_off_lines > 3 * m.n_lines,
    "too_many_words": lambda m: m.n_words > 100_000,
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass to be kept."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy(1, ("too_few_words", "repeated_windows"))
CURRENT_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "mostly_capitals",
        "bullet_list",
        "cut_off_lines",
    ),
)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _extend_ngram_hashes(width: int, hashes: Column) -> Column:
    """Combine the hashes of `width`-word n-grams into hashes of n-grams twice as long."""
    count = F.size(hashes) - width
    return F.zip_with(
        F.slice(hashes, 1, count),
        F.slice(hashes, width + 1, count),
        lambda a, b: F.xxhash64(a, b),
    )


def _find_repeated_ngram_starts(words: Column) -> Column:
    def find_duplicates(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda x, i: x.text.isin(
                F.get(sorted_ngrams, i - 1).text, F.get(sorted_ngrams, i + 1).text
            ),
        )

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - NGRAM_SIZE),
        lambda start: F.struct(
            word_ngram(words, start, NGRAM_SIZE).alias("text"), start.alias("start")
        ),
    )
    return F.sort_array(let(F.sort_array(ngrams), find_duplicates).start)


def _count_covered_words(starts: Column) -> Column:
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(NGRAM_SIZE)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. A hash pre-check lets most texts skip sorting their n-grams."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for width in (1, 2, 4):
        hashes = let(hashes, partial(_extend_ngram_hashes, width))
    return (
        F.when(F.size(words) <= NGRAM_SIZE, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(let(_find_repeated_ngram_starts(words), _count_covered_words))
    )


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(tokenized: Column) -> Column:
        words, lines = tokenized.words, tokenized.lines
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": F.size(lines),
            "n_letters": F.length(text)
            - F.length(F.regexp_replace(text, r"[\p{L}\p{M}]+", "")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦▪]\s"))
            ),
            "n_cut_off_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in metrics.items()]
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        F.struct(tokenize_words(text).alias("words"), lines.alias("lines")),
        build_metrics,
    )


def _compute_failure_bitmask(measurements: Column) -> Column:
    bits = [
        F.when(fails(measurements), RULE_BITS[name]).otherwise(0).cast("long")
        for name, fails in RULES.items()
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the text metrics and `failure_bits` for each input row, without a shuffle.

    Words are split on ASCII whitespace, and only lines containing a word are counted. Null or empty text has all-zero
    metrics and fails only `too_few_words`. Long texts aren't truncated. Duplicate rows and rows with a null id are
    processed like any other. Empty input returns no rows, and extra columns are ignored.
    """
    metrics = let(
        _compute_text_metrics(text_or_empty()),
        lambda m: m.withField("failure_bits", _compute_failure_bitmask(m)),
    )
    return docs.select("doc_id", F.inline(F.array(metrics)))


def decode_rule_names(bitmask: Column) -> Column:
    """Return the names of the rules whose bits are set in `bitmask`."""
    return F.array_compact(
        F.array(
            *[
                F.when(bitmask.bitwiseAND(bit) != 0, name)
                for name, bit in RULE_BITS.items()
            ]
        )
    )


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add a `kept` flag indicating whether each document passes `policy`, along with the `policy_version`."""
    return metrics.withColumns(
        {
            "kept": policy.keeps(F.col("failure_bits")),
            "policy_version": F.lit(policy.version),
        }
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Measure the impact of each rule, returning one row per rule that at least one document fails.

    `n_flipped` and `words_flipped` count the documents and words gained by removing the rule or, if it isn't
    `enforced`, lost by adding it. `always_with` and `ever_with` list the other rules failed by all or any of the
    documents that fail it.
    """
    bitmask_counts = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_bit = F.create_map(
        *[F.lit(part) for entry in RULE_BITS.items() for part in entry]
    )[F.col("rule")]
    other_failures = F.col("failure_bits").bitwiseXOR(rule_bit)
    return (
        bitmask_counts.withColumn(
            "rule", F.explode(decode_rule_names(F.col("failure_bits")))
        )
        .groupBy("rule", F.col("rule").isin(*policy.rules).alias("enforced"))
        .agg(
            F.sum("docs").alias("n_failed"),
            F.sum(
                F.when(policy.keeps(other_failures), F.col("docs")).otherwise(0)
            ).alias("n_flipped"),
            F.sum(
                F.when(policy.keeps(other_failures), F.col("words")).otherwise(0)
            ).alias("words_flipped"),
            decode_rule_names(F.bit_and(other_failures)).alias("always_with"),
            decode_rule_names(F.bit_or(other_failures)).alias("ever_with"),
        )
    )


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Keep the rows that pass `policy`, evaluated row by row during the scan. Null and empty texts are dropped."""
    return docs.filter(
        policy.keeps(
            let(_compute_text_metrics(text_or_empty()), _compute_failure_bitmask)
        )
    )
