"""Two-stage language identification: predict the language family, then the language within it.

Families are classified by one-vs-rest linear support vector machines (SVMs). Within a family, the language is chosen
by one-vs-one voting, so each SVM only has to learn the features that separate a single pair of languages.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tierbook.llm.columns import text_or_empty
from tierbook.llm.shipping import ship_library
from tierbook.llm.training import SampleLimits, collect_training_sample

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any other label is treated as its own family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayic": ("id", "ms"),
}

MAX_MODEL_BYTES = 256 << 20

_FEATURE_BITS = 16
_LONGEST_NGRAM = 3
_BLOCK_CHARS = 1 << 20
_HASH_FACTOR = np.uint32(0x9E3779B1)

_SVM_COST = 10.0
_MAX_EPOCHS = 30
_TOLERANCE = 0.1

_PREDICTION_TYPE = pa.struct(
    [("language", pa.string()), ("family", pa.string()), ("score", pa.float64())]
)

FeatureVector = tuple[np.ndarray, np.ndarray]


@cache
def _build_word_char_table() -> np.ndarray:
    """Build a lookup table that maps letter and mark code points to themselves and all others to zero."""
    code_points = range(sys.maxunicode + 1)
    return np.fromiter(
        (
            code if unicodedata.category(chr(code))[0] in "LM" else 0
            for code in code_points
        ),
        np.uint32,
    )


def _extract_features(text: str) -> FeatureVector | None:
    """Return a sparse unit vector of hashed character n-grams, or None if `text` has no letters.

    Values are the square roots of the relative n-gram frequencies.
    """
    if not any(map(str.isalpha, text)):
        return None
    padded, block_counts = f" {text.lower()} ", []
    for start in range(0, len(padded), _BLOCK_CHARS):
        block = padded[start : start + _BLOCK_CHARS + _LONGEST_NGRAM - 1].encode(
            "utf-32-le"
        )
        code_points = _build_word_char_table()[np.frombuffer(block, "<u4")]
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        ngrams = []
        for offset in range(_LONGEST_NGRAM):
            hashes = (hashes[:-1] + code_points[offset:] + np.uint32(1)) * _HASH_FACTOR
            in_word = (code_points[: len(hashes)] | code_points[offset:])[
                :_BLOCK_CHARS
            ] != 0
            ngrams.append(
                hashes[:_BLOCK_CHARS][in_word] >> np.uint32(32 - _FEATURE_BITS)
            )
        block_counts.append(np.unique(np.concatenate(ngrams), return_counts=True))
    indices, counts = map(np.concatenate, zip(*block_counts))
    if len(block_counts) > 1:
        indices, inverse = np.unique(indices, return_inverse=True)
        counts = np.bincount(inverse, counts)
    return indices.astype(np.uint16), np.sqrt(counts / counts.sum()).astype(np.float32)


def _fit_linear_svm(
    positive: Sequence[FeatureVector], negative: Sequence[FeatureVector]
) -> np.ndarray:
    """Fit a hinge-loss linear SVM by dual coordinate descent (Hsieh et al., 2008) and return its weights."""
    examples = [(1.0, *vector) for vector in positive] + [
        (-1.0, *vector) for vector in negative
    ]
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(examples)):
            label, indices, values = examples[i]
            dual = min(
                max(duals[i] + 1 - label * float(weights.take(indices) @ values), 0.0),
                _SVM_COST,
            )
            if step := dual - duals[i]:
                weights[indices] += label * step * values
                duals[i], max_step = dual, max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


def _stack_weights(weights: Sequence[np.ndarray]) -> np.ndarray:
    return (
        np.column_stack(weights)
        if weights
        else np.zeros((1 << _FEATURE_BITS, 0), np.float32)
    )


def _margin_to_confidence(margin: float) -> float:
    """Convert an SVM margin to a confidence score: 0.5 at the decision boundary and about 0.95 at a margin of 1."""
    return float(0.5 + 0.5 * np.tanh(1.5 * margin))


@dataclass(frozen=True)
class LanguageFamily:
    """A group of related `languages`. `machines` holds one column of SVM weights per language pair."""

    name: str
    languages: tuple[str, ...]
    machines: np.ndarray

    def elect(self, vector: FeatureVector) -> tuple[str, float]:
        """Return the language with the most one-vs-one votes and the confidence of its minimum margin.

        Ties are broken by the largest minimum margin.
        """
        indices, values = vector
        votes = Counter()
        min_margins = dict.fromkeys(self.languages, np.inf)
        for (a, b), margin in zip(
            combinations(self.languages, 2),
            values @ self.machines.take(indices, axis=0),
        ):
            votes[a if margin >= 0 else b] += 1
            min_margins[a], min_margins[b] = min(min_margins[a], margin), min(
                min_margins[b], -margin
            )
        winner = max(
            self.languages,
            key=lambda language: (votes[language], min_margins[language]),
        )
        return winner, _margin_to_confidence(min_margins[winner])


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. `machines` holds one column of SVM weights per entry in `families`."""

    families: tuple[LanguageFamily, ...]
    machines: np.ndarray

    @classmethod
    def fit(
        cls,
        vectors_by_language: Mapping[str, list[FeatureVector]],
        family_definitions: Mapping[str, Sequence[str]],
    ) -> LanguageModel:
        family_by_language = {
            language: name
            for name, languages in family_definitions.items()
            for language in languages
        }
        languages_by_family: dict[str, list[str]] = {}
        for language in sorted(vectors_by_language):
            languages_by_family.setdefault(
                family_by_language.get(language, language), []
            ).append(language)
        num_classifiers = sum(
            1 + len(group) * (len(group) - 1) // 2
            for group in languages_by_family.values()
        )
        if num_classifiers * 4 << _FEATURE_BITS > MAX_MODEL_BYTES:
            raise ValueError(
                f"{num_classifiers} machines are too many to broadcast; divide the largest families"
            )
        families, family_weights = [], []
        for name, group in languages_by_family.items():
            pairwise_weights = [
                _fit_linear_svm(vectors_by_language[a], vectors_by_language[b])
                for a, b in combinations(group, 2)
            ]
            families.append(
                LanguageFamily(name, tuple(group), _stack_weights(pairwise_weights))
            )
            positive = [
                vector for language in group for vector in vectors_by_language[language]
            ]
            negative = [
                vector
                for language in sorted(vectors_by_language.keys() - group)
                for vector in vectors_by_language[language]
            ]
            family_weights.append(_fit_linear_svm(positive, negative))
        return cls(tuple(families), _stack_weights(family_weights))

    def predict(self, text: str) -> tuple[str, str | None, float]:
        vector = _extract_features(text) if self.families else None
        if vector is None:
            return UNDETERMINED, None, 0.0
        indices, values = vector
        margins = values @ self.machines.take(indices, axis=0)
        family = self.families[margins.argmax()]
        language, confidence = family.elect(vector)
        return (
            language,
            family.name,
            round(confidence * _margin_to_confidence(margins.max()), 4),
        )


def train_language_classifier(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_limits: SampleLimits = SampleLimits(),
) -> LanguageModel:
    """Train on `text` and `lang` from a sample of `docs`, skipping rows with no ID, no `lang` or no letters."""
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    sample = collect_training_sample(docs, labels, text_or_empty(), sample_limits)
    vectors_by_language: dict[str, list[FeatureVector]] = {}
    for language, text in zip(sample["label"].to_pylist(), sample["features"]):
        if vector := _extract_features(text.as_py()):
            vectors_by_language.setdefault(language, []).append(vector)
    return LanguageModel.fit(vectors_by_language, families)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `language`, `family` and `score` for each row, using only its full text and no shuffle.

    The score ranges from 0 to 1 and increases with the margins of both stages; it isn't a calibrated probability. The
    result is `und` with score 0 if the text is null or has no letters, or if the model has no languages. Exact ties
    resolve to the first label in order. Identical texts get identical results regardless of ID, including null IDs.
    Empty input returns no rows, and extra columns are ignored.
    """
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_model.value.predict(text.as_py()) for text in texts],
            _PREDICTION_TYPE,
        )

    return docs.select("doc_id", F.inline(F.array(predict(text_or_empty()))))
