"""Queries that run each corpus operator on the full tables in a folder, using the default settings.

The folder contains `documents`, `pages`, `benchmark` and `labels`, each as `<name>.parquet`. For operators that
rewrite text, the query returns digests of the output, which makes two runs easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierbook.llm import quality
from tierbook.llm.decontamination import extract_benchmark_ngrams, find_contamination
from tierbook.llm.language import identify_languages, train_language_classifier
from tierbook.llm.license_catalogue import load_builtin_catalogue
from tierbook.llm.licenses import scan_licenses
from tierbook.llm.lines import dedup_lines
from tierbook.llm.mixing import SourceMixture, assign_cyclic_weights
from tierbook.llm.simhash import cluster_near_duplicates
from tierbook.llm.substrings import PASSAGE_WORDS, remove_duplicate_substrings
from tierbook.llm.toxicity import score_toxicity, train_toxicity
from tierbook.llm.urls import ALLOW, BLOCK, classify_urls, create_rules_df
from tierbook.operators.staging import materialize

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def _array_size(name: str) -> Column:
    return F.size(name).cast("long")


def _materialize_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        quality.compute_quality_metrics(read_table(spark, data_dir, "documents")),
        "quality-ledger",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, its failed rules, and whether it passes the current policy."""
    failure_bits = F.col("failure_bits")
    return quality.apply_policy(_materialize_quality_metrics(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps(failure_bits)).alias("base_failed"),
        "kept",
        "policy_version",
        "failure_bits",
    )


def quality_rule_ablations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each quality rule, count the documents and words whose outcome depends on that rule alone."""
    return quality.compute_rule_ablations(_materialize_quality_metrics(spark, sf_dir))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's n-gram overlap with the benchmark, with a count and digest of the matching items."""
    ngrams = extract_benchmark_ngrams(read_table(spark, sf_dir, "benchmark"))
    return find_contamination(read_table(spark, sf_dir, "documents"), ngrams).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the matching rule."""
    return classify_urls(
        read_table(spark, sf_dir, "pages"), create_rules_df(spark, URL_RULES)
    ).drop("url")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mixture the size of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    allocations = SourceMixture(assign_cyclic_weights(docs, SOURCE_WEIGHTS)).allot(docs)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize substring deduplication for each document, including the number of words in repeated passages."""
    repeated_words = F.aggregate(
        "passages",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.stop - span.start,
    )
    return remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents"), passage_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("spans") + F.size("passages") > 0).alias("has_repeats"),
        repeated_words.alias("n_repeated_words"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with one of five label folds held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, 5)
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, sf_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of four folds held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = identify_languages(
        docs, train_language_classifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
        "family",
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the known licences that each document matches or contains, and their most restrictive terms."""
    return scan_licenses(
        read_table(spark, sf_dir, "documents"), load_builtin_catalogue(spark)
    )


def frequent_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's line counts and text digest after dropping long lines shared by many documents."""
    return dedup_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "row.doc_id",
        "n_lines",
        _array_size("dropped_lines").alias("n_dropped"),
        F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256"),
    )
