"""Weighted source mixing with a cap on the number of epochs per source.

Targets are computed by capped water-filling. Each source is repeated for as many full epochs as fit its target, and
the remainder is sampled in seeded hash order. The plan has one row per source, so documents only need a lookup join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierbook.llm.columns import pack_rows, text_or_empty, tokenize_words
from tierbook.operators.joins import lookup_join, salted_lookup_join
from tierbook.operators.ordered import number_rows
from tierbook.operators.staging import materialize

_SAMPLING_HASH_BITS = 62


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weights`, in code point order with nulls last."""
    numbered_sources = number_rows(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")]
    )
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    return numbered_sources.select(
        "source",
        F.get(F.lit([float(weight) for weight in weights]), weight_index).alias(
            "weight"
        ),
    )


def allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a `target` column with each source's weighted share of `budget`.

    `sources` should be materialized and have `source_size` and `weight`. Targets are capped at `max_epochs` times the
    source size, and the excess is redistributed by weight until none exceeds its cap. If every source is capped, the
    targets fall short of the budget.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= weight * scale
        num_capped, capped_total, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * scale))
        scale = max(scale, (budget - capped_total) / uncapped_weight)
        prev_num_capped = num_capped


def _preceding_word_count(order_col: str) -> Column:
    window = (
        Window.partitionBy("source")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum("words").over(window))


def _compute_sampling_thresholds(
    doc_sizes: DataFrame, remainders: DataFrame, max_docs: int
) -> DataFrame:
    """Compute each source's `draw_limit` so that documents hashing below it come closest to `spare` words in total.

    The hash range is split into about sqrt(`max_docs`) strata. Their word counts identify the stratum containing the
    threshold, and only that stratum is sorted, so no window partition has many more than sqrt(`max_docs`) rows.
    """
    shift = _SAMPLING_HASH_BITS - (max_docs.bit_length() + 1) // 2
    stratified = doc_sizes.withColumn("stratum", F.shiftright("draw", shift))
    strata = stratified.groupBy("source", "stratum").agg(F.sum("size").alias("words"))
    boundary_strata = (
        lookup_join(strata, remainders, "source", "inner", match_nulls=True)
        .withColumn("lacking", F.col("spare") - _preceding_word_count("stratum"))
        .filter((F.col("lacking") >= 0) & (F.col("lacking") < F.col("words")))
        .select("source", "stratum", "lacking")
    )
    candidate_limit = F.when(F.col("overshoots"), F.col("draw")).otherwise(
        F.shiftleft(F.col("stratum") + 1, shift)
    )
    return (
        lookup_join(
            stratified,
            materialize(boundary_strata, "mix-edges"),
            ["source", "stratum"],
            "inner",
            match_nulls=True,
        )
        .groupBy("source", "stratum", "lacking", "draw")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "overshoots",
            _preceding_word_count("draw") + F.col("words") / 2 >= F.col("lacking"),
        )
        .groupBy("source")
        .agg(F.min(candidate_limit).alias("draw_limit"))
    )


@dataclass(frozen=True)
class SourceMixture:
    """A mixture defined by `weights` (`source`, `weight`) and a total word `budget`, by default the corpus size.

    A null source is treated as a regular source. Sources without a positive weight are excluded, and duplicate
    entries have their weights summed. Documents with no words are never sampled. The result is deterministic for a
    given `seed`, regardless of partitioning. Each source is within half a document of its target, counting rows with
    the same id and text as one. Rows with a null id are sampled by their text. Long texts aren't truncated, empty
    input returns no rows, and extra columns don't affect sampling.
    """

    weights: DataFrame
    max_epochs: float = 3.0
    budget: float | None = None
    seed: int = 0

    def allot(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `source`, `size` in words, `source_size`, `target` and number of `copies`."""
        doc_sizes = self._sized(docs)
        return self._with_copies(doc_sizes, doc_sizes).select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs` once per allocated copy, adding or replacing a 1-based `copy_no` column."""
        rows = self._with_copies(
            pack_rows(docs.drop("copy_no"), *self._measures()), self._sized(docs)
        )
        copy_numbers = F.when(
            F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies").cast("int"))
        )
        return rows.select("row", F.explode(copy_numbers).alias("copy_no")).select(
            "row.*", "copy_no"
        )

    def _measures(self) -> list[Column | str]:
        word_count = F.size(tokenize_words(text_or_empty())).cast("long")
        sampling_hash = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), "doc_id", "text"), 64 - _SAMPLING_HASH_BITS
        )
        return [
            "doc_id",
            "source",
            word_count.alias("size"),
            sampling_hash.alias("draw"),
        ]

    def _sized(self, docs: DataFrame) -> DataFrame:
        return materialize(docs.select(*self._measures()), "mix-sizes")

    def _plan(self, doc_sizes: DataFrame) -> DataFrame:
        valid_weights = self.weights.filter((F.col("weight") > 0) & ~F.isnan("weight"))
        weights = valid_weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
        )
        sources = materialize(
            lookup_join(source_sizes, weights, "source", match_nulls=True).fillna(
                {"weight": 0.0}
            ),
            "mix-sources",
        )
        total_words, max_docs = sources.agg(
            F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.max("n_docs"))
        ).first()
        targets = (
            allocate_budget(
                sources,
                total_words if self.budget is None else self.budget,
                self.max_epochs,
            )
            .withColumn(
                "epochs", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
            )
            .withColumn(
                "spare", F.col("target") - F.col("epochs") * F.col("source_size")
            )
        )
        thresholds = _compute_sampling_thresholds(
            doc_sizes, targets.select("source", "spare"), max_docs
        )
        return materialize(
            lookup_join(targets, thresholds, "source", match_nulls=True), "mix-plan"
        )

    def _with_copies(self, df: DataFrame, doc_sizes: DataFrame) -> DataFrame:
        copies = F.col("epochs") + F.when(
            F.col("draw") < F.col("draw_limit"), 1
        ).otherwise(0)
        joined = salted_lookup_join(
            df, self._plan(doc_sizes), ["source"], spread_by=["draw"], match_nulls=True
        )
        return joined.withColumn(
            "copies", F.when(F.col("size") > 0, copies).otherwise(0)
        )
