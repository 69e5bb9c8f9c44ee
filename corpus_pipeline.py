"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes the Spark session, the previous stage's output and the directory of the input tables.
Quality filtering runs first to reduce the work in later stages. Boilerplate lines are removed before SimHash
fingerprinting because they would make distinct texts look similar. Source mixing runs last because its targets must
be based on the final word counts.

All stages process texts of any length without truncation, return empty output for empty input, and preserve extra
columns regardless of name; only an existing `copy_no` is overwritten. Rows are never dropped for a null id, language
or source. Duplicate rows are retained until near-deduplication keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierbook.llm.decontamination import extract_benchmark_ngrams, drop_contaminated
from tierbook.llm.lines import drop_frequent_lines
from tierbook.llm.mixing import SourceMixture, assign_cyclic_weights
from tierbook.llm.quality import drop_low_quality
from tierbook.llm.queries import SOURCE_WEIGHTS, read_table
from tierbook.llm.simhash import drop_near_duplicates
from tierbook.operators.staging import scratch_folder, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or empty text."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each frequent line from all but one document. Keep all rows, even if the text is null or becomes empty."""
    return drop_frequent_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id. Null and empty texts share a cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    return drop_contaminated(
        docs, extract_benchmark_ngrams(read_table(spark, sf_dir, "benchmark"))
    )


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents that contain words so each source meets its target, numbering the copies in `copy_no`."""
    return SourceMixture(assign_cyclic_weights(docs, SOURCE_WEIGHTS)).sample(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to Parquet and reading it back for the next.

    A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{scratch_folder(spark, name)}/documents"
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
