"""Collect a size-limited sample of labelled documents for training a classifier."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.operators.joins import lookup_join, filter_not_null
from tierbook.operators.staging import materialize

MAX_CLASSES = 1000

_PRIORITY_BITS = 53


@dataclass(frozen=True)
class SampleLimits:
    """Training sample limits: `max_rows` documents, split evenly across classes, and `max_bytes` of text.

    Texts larger than 1/16 of `max_bytes` are excluded so that no single text dominates the sample.
    """

    max_rows: int = 8000
    max_bytes: int = 64 << 20


def _sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a stratified sample of up to `max_rows` labels, with `priority` uniform on [0, 1) within each class."""
    class_counts = labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"The labels have more than {MAX_CLASSES} classes")
    sampling_rates = [
        F.lit(item)
        for label, count in class_counts
        for item in (label, min(1.0, max_rows / len(class_counts) / count))
    ]
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "label"), 64 - _PRIORITY_BITS)
        / 2**_PRIORITY_BITS
    )
    prioritized = labels.withColumn(
        "priority",
        (
            uniform_hash / F.create_map(*sampling_rates)[F.col("label")]
            if class_counts
            else uniform_hash
        ),
    )
    return prioritized.filter("priority < 1").orderBy("priority").limit(max_rows)


def collect_training_sample(
    docs: DataFrame, labels: DataFrame, features: Column, limits: SampleLimits
) -> pa.Table:
    """Collect `label` and `features` for a sample of the documents in `labels`, which has `doc_id` and `label`.

    Sampling and ordering are hash-based and independent of partitioning. Null IDs, null labels and labels with no
    matching document are dropped. Examples are deduplicated by text and label, so a text with two labels appears once
    for each.
    """
    valid_labels = filter_not_null(
        labels.select("doc_id", "label"), "doc_id", "label"
    ).distinct()
    matched_labels = materialize(
        lookup_join(
            valid_labels, docs.select("doc_id").distinct(), "doc_id", "left_semi"
        ),
        "labels",
    )
    texts = docs.select(
        "doc_id", "text", F.zeroifnull(F.octet_length("text")).alias("n_bytes")
    )
    examples = (
        texts.join(
            F.broadcast(_sample_labels(matched_labels, limits.max_rows)), "doc_id"
        )
        .filter(F.col("n_bytes") <= limits.max_bytes // 16)
        .select(
            "priority",
            F.xxhash64("text").alias("text_hash"),
            "n_bytes",
            "label",
            features.alias("features"),
        )
    )
    dedup_aggs = F.min("priority").alias("priority"), *[
        F.first(name).alias(name) for name in ("n_bytes", "features")
    ]
    examples = materialize(
        examples.groupBy("text_hash", "label").agg(*dedup_aggs), "examples"
    )

    cutoff, total_bytes = 1.0, 0
    sizes = (
        examples.select("priority", "n_bytes")
        .orderBy("priority")
        .take(limits.max_rows + 1)
    )
    for count, (priority, n_bytes) in enumerate(sizes, start=1):
        total_bytes += n_bytes
        if count > limits.max_rows or total_bytes > limits.max_bytes:
            cutoff = priority
            break
    sample = examples.filter(F.col("priority") < cutoff).toArrow()
    return sample.sort_by(
        [("priority", "ascending"), ("text_hash", "ascending")]
    ).select(["label", "features"])
