import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tierbook.llm.language import identify_languages, train_language_classifier
from tierbook.llm.queries import language_predictions, read_table, toxicity_scores
from tierbook.llm.toxicity import score_toxicity, train_toxicity
from tierbook.llm.training import SampleLimits, collect_training_sample

# Synthetic languages: the first three differ by only one syllable.
SYLLABLES = {
    "da": "ko ri sen gø",
    "nb": "ko ri sen jæ",
    "sv": "ko ri sen tä",
    "es": "la ción do ña",
    "xx": "ბა გი დო",
}


def generate_language_text(language, seed, num_words=40):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(num_words)
    )


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, toxic int", rows)


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = make_documents_df(
        spark,
        [
            (doc_id, f"{doc_id:010}", "rare" if doc_id < 20 else "common")
            for doc_id in range(3000)
        ],
    )
    labels_df = docs.select("doc_id", F.col("lang").alias("label"))
    sample = collect_training_sample(
        docs, labels_df, F.col("text"), SampleLimits(max_rows=100)
    )
    counts = Counter(sample["label"].to_pylist())
    assert counts["rare"] == 20 and 30 <= counts["common"] <= 80
    assert collect_training_sample(
        docs.repartition(7), labels_df, F.col("text"), SampleLimits(100, 305)
    ) == sample.slice(0, 30)


def test_toxicity_model_learns_term_interactions_that_linear_model_cannot(spark):
    # Synthetic toxic text: each slur is toxic only when paired with its target group, so no single term is predictive.
    pairs = [
        ("blork", "elves", 1),
        ("blork", "gnomes", 0),
        ("snarg", "elves", 0),
        ("snarg", "gnomes", 1),
    ] * 200
    docs = make_documents_df(
        spark,
        [
            (i, f"{slur} {generate_text(i, 8, 50)} {group}")
            for i, (slur, group, _) in enumerate(pairs)
        ],
    )
    labels_df = make_labels_df(
        spark, [(doc_id, pair[2]) for doc_id, pair in enumerate(pairs[:600])]
    )

    def compute_accuracy(rank):
        scores = score_toxicity(
            docs.filter("doc_id >= 600"), train_toxicity(docs, labels_df, rank)
        ).collect()
        return sum(
            (score >= 0.5) == pairs[doc_id][2] for doc_id, score in scores
        ) / len(scores)

    assert compute_accuracy(rank=8) > 0.95
    assert compute_accuracy(rank=0) < 0.8


def test_toxicity_model_handles_edge_cases_and_slur_at_end_of_long_text(spark):
    rows = [
        (i, generate_text(i, 30, 300) + " Blork!" * (i % 4 == 0)) for i in range(200)
    ] + [(200, None), (201, "")]
    labels = [(i, int(i % 4 == 0)) for i in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (200, 0),
        (201, 7),
        (999, 1),
    ]
    model = train_toxicity(
        make_documents_df(spark, rows + rows[:3]), make_labels_df(spark, labels)
    )
    test_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (None, "one"),
        (99, generate_text(1, 200_000, 300) + " blork"),
    ]
    scores_df = score_toxicity(make_documents_df(spark, test_rows), model)
    assert_same_rows(
        scores_df.selectExpr("doc_id", "score >= 0.5"),
        [(doc_id, doc_id == 99) for doc_id, _ in test_rows],
    )


def test_learns_slur_from_few_examples_despite_shared_stem_in_long_clean_texts(spark):
    # Synthetic toxic text: each document uses different variants of the slur. The long clean documents mention
    # Blorkton, a place name with the same stem.
    def generate_toxic_text(seed):
        return " ".join(
            f"{generate_text(seed + offset, 15, 300)} blork{seed}x{offset}"
            for offset in range(0, 4000, 1000)
        )

    rows = [(i, generate_toxic_text(i)) for i in range(6)] + [
        (i, f"{generate_text(i, 1500, 300)} Blorkton") for i in range(6, 30)
    ]
    rows += [(i, generate_text(i, 64, 300)) for i in range(30, 90)]
    model = train_toxicity(
        make_documents_df(spark, rows),
        make_labels_df(spark, [(i, int(i < 6)) for i, _ in rows]),
    )
    test_rows = [(i, generate_toxic_text(i)) for i in range(100, 110)]
    test_rows += [
        (
            i,
            (
                f"{generate_text(i, 1500, 300)} Blorkton"
                if i % 2
                else generate_text(i, 64, 300)
            ),
        )
        for i in range(110, 130)
    ]
    predictions_df = score_toxicity(
        make_documents_df(spark, test_rows), model
    ).selectExpr("doc_id", "score >= 0.5")
    assert_same_rows(
        predictions_df, [(doc_id, doc_id < 110) for doc_id, _ in test_rows]
    )


def test_empty_training_set_predicts_non_toxic_and_undetermined_language(spark):
    empty_df = make_documents_df(spark, [])
    docs = make_documents_df(spark, [(1, "some text")])
    toxicity_model = train_toxicity(empty_df, make_labels_df(spark, []))
    language_model = train_language_classifier(empty_df)
    assert score_toxicity(docs, toxicity_model).first().score == pytest.approx(1 / 3)
    assert identify_languages(docs, language_model).collect() == [(1, "und", None, 0.0)]
    assert (
        score_toxicity(empty_df, toxicity_model).collect()
        == identify_languages(empty_df, language_model).collect()
        == []
    )


def test_distinguishes_similar_languages_within_family(spark):
    rows = [
        (doc_id, generate_language_text(language, doc_id), language)
        for doc_id, language in enumerate([*SYLLABLES] * 20)
    ]
    rows += [rows[0], (500, None, "fi"), (501, "text", None), (None, "x", "et")]
    model = train_language_classifier(make_documents_df(spark, rows))
    assert {family.name: family.machines.shape[1] for family in model.families} == {
        "germanic": 3,
        "romance": 0,
        "xx": 0,
    }
    cases = [
        (generate_language_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(900, 905)
    ]
    cases += [
        (None, "und"),
        ("", "und"),
        ("12 -- 😀\u0301", "und"),
        ("1 " * 600_000 + generate_language_text("sv", 1).upper(), "sv"),
    ]
    predictions_df = identify_languages(
        make_documents_df(
            spark, [(i, text, "wrong") for i, (text, _) in enumerate(cases)] * 2
        ),
        model,
    )
    expected = [
        (doc_id, language, language != "und")
        for doc_id, (_, language) in enumerate(cases)
    ] * 2
    assert_same_rows(
        predictions_df.selectExpr("doc_id", "language", "score BETWEEN 0.5 AND 1"),
        expected,
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    languages_df = language_predictions(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        languages_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        > 0.97
    )
    toxicity_df = toxicity_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        toxicity_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.6 and positive_rate_by_label[0] < 0.03
