"""Score toxicity with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a latent vector, and each pair of terms in a text contributes the dot product of
their vectors. This captures interactions, such as an insult combined with the name of a group, where neither term is
toxic alone. The sum over all pairs is computed in time linear in the number of terms.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.llm.columns import text_or_empty
from tierbook.llm.shipping import ship_library
from tierbook.llm.training import SampleLimits, collect_training_sample

_TARGET_UPDATES = 16_000
_MAX_EPOCHS = 20
_LEARNING_RATE = 0.3
_WEIGHT_PENALTY = 0.0003
_FACTOR_PENALTY = 0.01

# Terms are whole words plus their prefixes of these lengths, so inflected forms and compounds share features.
_STEM_LENGTHS = (3, 5, 7)

# A priori, about one in this many terms is expected to be predictive of the label.
_PRIOR_ODDS = 30_000

# The relevance of a term that is certain to occur only in toxic texts.
_RELEVANCE_SATURATION = 4.0

# Cap on the logarithmic term-frequency multiplier.
_MAX_TERM_BOOST = 2.0

_CODE_POINT_BITS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TermCounts(NamedTuple):
    """A text's sorted, distinct 32-bit term `hashes`, their `counts`, and its total word count `n_words`."""

    hashes: np.ndarray
    counts: np.ndarray
    n_words: int

    def testimony(self) -> np.ndarray:
        """Return each term's observation weight, which increases with its relative frequency in the text.

        A long non-toxic text can contain almost any word once, and must not outweigh a short toxic text dominated
        by that word.
        """
        frequency_pct = 100 * self.counts / (self.n_words + 100)
        return 0.3 + 2.25 * np.minimum(frequency_pct, 2)


def _normalize_text() -> Column:
    return F.regexp_replace(F.lower(text_or_empty()), r"[^\p{L}\p{M}\p{N} ]+", " ")


def hash_terms(text: str) -> TermCounts:
    """Hash and count the terms in a space-delimited text.

    Each character is hashed with its position in the word, so a word or stem hash is the difference of two prefix sums.
    """
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    spaces = np.flatnonzero(code_points == ord(" "))
    starts, lengths = spaces[:-1], np.diff(spaces) - 1
    positions = np.arange(spaces[-1]) - np.repeat(starts, lengths + 1)
    char_hashes = (positions << _CODE_POINT_BITS | code_points[:-1]).view(
        np.uint64
    ) * _HASH_MULTIPLIER
    for _ in range(2):
        char_hashes = (char_hashes ^ (char_hashes >> 32)) * _HASH_MULTIPLIER
    prefix_sums = np.cumsum(char_hashes)
    word_hashes = (prefix_sums[starts + lengths] - prefix_sums[starts])[lengths > 0]
    stem_hashes = [
        (prefix_sums.take(starts + size, mode="clip") - prefix_sums[starts])[
            lengths > size
        ]
        for size in _STEM_LENGTHS
    ]
    hashes = (np.concatenate([word_hashes, *stem_hashes]) >> 32).astype(np.uint32)
    return TermCounts(*np.unique(hashes, return_counts=True), len(word_hashes))


def _sigmoid(value: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(value / 2)


def _build_vocabulary(
    examples: Sequence[TermCounts], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and relevance scores of terms that occur in more than one example.

    Relevance is the deviation of a term's toxicity rate from the base rate, times the probability that it is real.
    """
    terms, doc_frequency = np.unique(
        np.concatenate([example.hashes for example in examples]), return_counts=True
    )
    observed = np.zeros((2, len(terms)))
    for example, is_toxic in zip(examples, labels):
        observed[
            int(is_toxic), np.searchsorted(terms, example.hashes)
        ] += example.testimony()
    base_rate = labels.mean()
    term_totals = observed.sum(axis=0)
    expected = np.outer([1 - base_rate, base_rate], term_totals)
    log_likelihood_ratio = (
        observed * np.log(np.where(observed > 0, observed / expected, 1))
    ).sum(axis=0)
    deviation = np.abs((observed[1] + base_rate) / (term_totals + 1) - base_rate) / max(
        base_rate, 1 - base_rate
    )
    relevance = (
        _RELEVANCE_SATURATION
        * deviation
        * _sigmoid(log_likelihood_ratio - np.log(_PRIOR_ODDS))
    )
    return terms[doc_frequency > 1], relevance[doc_frequency > 1]


@dataclass
class ToxicityModel:
    """A factorization machine over the sorted term hashes in `terms`.

    Each row of `parameters` holds a linear weight followed by a latent vector. A term's feature value is its
    `relevance` scaled by log term frequency, with a floor of 1 / sqrt(distinct terms in the text). Predictive terms
    therefore keep their full effect at any text length, while the noise from all other terms stays bounded.
    """

    terms: np.ndarray
    relevance: np.ndarray
    parameters: np.ndarray
    bias: float = 0.0

    @classmethod
    def fit(
        cls,
        examples: Sequence[TermCounts],
        labels: np.ndarray,
        rank: int,
        seed: int = 0,
    ) -> ToxicityModel:
        """Minimize logistic loss with AdaGrad, alternating toxic and non-toxic examples to balance the classes."""
        if labels.all() or not labels.any():
            odds = (labels.sum() + 1) / ((~labels).sum() + 2)
            return cls(
                np.zeros(0, np.uint32),
                np.zeros(0),
                np.zeros((0, 1 + rank)),
                float(np.log(odds)),
            )
        terms, relevance = _build_vocabulary(examples, labels)
        rng = np.random.default_rng(seed)
        model = cls(
            terms,
            relevance,
            rng.normal(0, 0.02, (len(terms), 1 + rank)).astype(np.float32),
        )

        features = [model._inputs(example) for example in examples]
        samples_per_class = min(_TARGET_UPDATES, _MAX_EPOCHS * len(examples)) // 2
        indices_by_class = [
            np.resize(rng.permutation(np.flatnonzero(mask)), samples_per_class)
            for mask in (labels, ~labels)
        ]
        penalties = np.array([_WEIGHT_PENALTY] + [_FACTOR_PENALTY] * rank, np.float32)
        grad_sq_sums = np.ones_like(model.parameters)
        bias_grad_sq_sum = 1.0
        for index in np.column_stack(indices_by_class).ravel():
            rows, values = features[index]
            margin, margin_gradient = model._margin(rows, values)
            error = float(_sigmoid(margin) - labels[index])
            current_params = model.parameters.take(rows, axis=0)
            gradient = error * margin_gradient + current_params * penalties
            grad_sq_sums[rows] = updated_sums = (
                grad_sq_sums.take(rows, axis=0) + gradient**2
            )
            bias_grad_sq_sum += error**2
            model.parameters[rows] = (
                current_params - _LEARNING_RATE * gradient / np.sqrt(updated_sums)
            )
            model.bias -= _LEARNING_RATE * error / bias_grad_sq_sum**0.5
        return model

    def _inputs(self, terms: TermCounts) -> tuple[np.ndarray, np.ndarray]:
        """Return the parameter row indices and feature values of the in-vocabulary `terms`."""
        rows = np.searchsorted(self.terms, terms.hashes)
        in_vocab = rows < len(self.terms)
        in_vocab[in_vocab] = self.terms[rows[in_vocab]] == terms.hashes[in_vocab]
        boost = np.minimum(np.log1p(terms.counts[in_vocab]), _MAX_TERM_BOOST)
        min_value = max(len(terms.hashes), 1) ** -0.5
        return rows[in_vocab], np.maximum(
            self.relevance[rows[in_vocab]] * boost, min_value
        ).astype(np.float32)

    def _margin(self, rows: np.ndarray, values: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the toxicity logit and its gradient with respect to the parameters in `rows`."""
        scaled = self.parameters.take(rows, axis=0) * values[:, None]
        other_term_sums = scaled.sum(axis=0) - scaled
        margin = self.bias + float(
            scaled[:, 0].sum() + (scaled * other_term_sums)[:, 1:].sum() / 2
        )
        other_term_sums[:, 0] = 1
        return margin, other_term_sums * values[:, None]

    def probability(self, terms: TermCounts) -> float:
        return float(_sigmoid(self._margin(*self._inputs(terms))[0]))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rank: int = 8,
    limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Train a model with `rank` latent factors on a sample of `labels`, which has `doc_id` and `toxic` (0 or 1).

    Other label values are ignored. Unless both classes are present, the model predicts a constant score: the smoothed
    fraction of toxic examples, which is 1/3 if there are no examples.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    sample = collect_training_sample(docs, valid_labels, _normalize_text(), limits)
    examples = [hash_terms(text.as_py()) for text in sample["features"]]
    return ToxicityModel.fit(examples, sample["label"].to_numpy() == 1, rank)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a toxicity `score` from 0 to 1 for each input row, without a shuffle.

    The score depends only on the full text, so identical texts score the same regardless of ID, including null IDs.
    Null or empty text is scored as having no in-vocabulary terms. Model size is bounded by the training sample size.
    Empty input returns no rows, and extra columns are ignored.
    """
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                broadcast_model.value.probability(hash_terms(text.as_py()))
                for text in texts
            ],
            pa.float64(),
        )

    return docs.select("doc_id", score_udf(_normalize_text()).alias("score"))
