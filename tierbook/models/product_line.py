"""Product line classification of ledger lines by description."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierbook.operators.joins import lookup_join
from tierbook.operators.staging import materialize

# Unigrams generalize to new items, while n-grams up to this length identify known ones.
_MAX_NGRAM_WORDS = 4

# An n-gram that occurs in this many lines gets half its full weight.
_SMOOTHING_COUNT = 5


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    """Explode the full `text` into one row per distinct word n-gram, with its hash in `phrase`."""
    ngrams_at_position = f"transform(sequence(1, {_MAX_NGRAM_WORDS}), size -> xxhash64(slice(words, place + 1, size)))"
    ngrams = F.expr(
        f"array_distinct(flatten(transform(words, (word, place) -> {ngrams_at_position})))"
    )
    words = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    return (
        texts.withColumn("words", words)
        .withColumn("phrase", F.explode(ngrams))
        .drop("text", "words")
    )


def _compute_ngram_votes(examples: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute a `vote` per n-gram and label: the label's share of the n-gram, weighted by informativeness.

    Informativeness is the Kullback-Leibler divergence of the n-gram's label distribution from the priors,
    which keeps long boilerplate from outweighing a single discriminative word. Votes are integers so that
    sums don't depend on aggregation order.
    """
    ngram_window = Window.partitionBy("phrase")
    counts = (
        _explode_ngrams(examples)
        .groupBy("phrase", "label")
        .agg(F.sum("lines").alias("lines"))
    )
    ngram_count = F.col("phrase_lines")
    label_share = F.col("lines") / ngram_count
    divergence = (label_share * F.log(label_share / F.col("prior")) * 1e9).cast(
        "bigint"
    )
    weight = (
        F.greatest(F.sum(divergence).over(ngram_window), F.lit(1000))
        * ngram_count
        / (ngram_count + _SMOOTHING_COUNT)
    )
    return (
        lookup_join(counts, priors, "label")
        .withColumn("phrase_lines", F.sum("lines").over(ngram_window).cast("double"))
        .select("phrase", "label", (weight * label_share).cast("bigint").alias("vote"))
    )


def predict_product_lines(labelled_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a lowercase `predicted_line` to `lines`, using n-gram votes learned from `labelled_lines`.

    Each distinct description is scored once. Descriptions with no known words get the most common label.
    """
    text = F.lower("description").alias("text")
    examples = labelled_lines.groupBy(text, F.lower("product_line").alias("label")).agg(
        F.count("*").alias("lines")
    )
    examples = materialize(examples, "examples")
    label_counts = examples.groupBy("label").agg(F.sum("lines").alias("label_lines"))
    priors = label_counts.select(
        "label",
        (F.col("label_lines") / label_counts.agg(F.sum("label_lines")).scalar()).alias(
            "prior"
        ),
    )
    most_common_label = label_counts.agg(
        F.min_by("label", F.struct(-F.col("label_lines"), "label"))
    ).scalar()

    # Descriptions can be very long, so use their hash as the join key.
    keyed_lines = lines.withColumn(
        "text_id", F.unhex(F.sha2(F.lower("description"), 256))
    )
    ngrams = _explode_ngrams(keyed_lines.select("text_id", text).distinct())
    predictions = (
        lookup_join(ngrams, _compute_ngram_votes(examples, priors), "phrase", "inner")
        .groupBy("text_id", "label")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("text_id")
        .agg(F.min_by("label", F.struct(-F.col("votes"), "label")).alias("best_label"))
    )
    return lookup_join(keyed_lines, predictions, "text_id").select(
        *lines.columns,
        F.coalesce("best_label", most_common_label).alias("predicted_line"),
    )
