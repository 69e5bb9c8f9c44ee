import random
from collections import defaultdict

import pytest

from tests.helpers import assert_same_rows, to_multiset, make_df
from tests.llm.corpus import make_documents_df
from tierbook.llm.mixing import SourceMixture, assign_cyclic_weights, allocate_budget
from tierbook.session import changed_settings


def make_corpus_rows():
    rng = random.Random(1)
    sources = ["hot"] * 600 + ["B"] * 200 + ["a"] * 40 + ["é"] * 5 + [None] * 100
    rows = [
        (doc_id, "w " * rng.randint(1, 40), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        (2000, None, None, "void"),
        (2001, "", "en", "a"),
        (None, "no id", "en", "a"),
    ]


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    sources_df = make_df(
        spark,
        "source_size bigint, weight double",
        [(10, 2.0), (100, 1.0), (890, 1.0), (0, 1.0), (5, 0.0)],
    )
    assert [row.target for row in allocate_budget(sources_df, 1000, 3).collect()] == [
        30,
        300,
        670,
        0,
        0,
    ]
    assert [row.target for row in allocate_budget(sources_df, 9999, 2).collect()] == [
        20,
        200,
        1780,
        0,
        0,
    ]


def test_sampling_is_deterministic_and_within_half_a_document_of_source_targets(spark):
    docs = make_documents_df(spark, make_corpus_rows())
    weights_df = assign_cyclic_weights(docs, (1, 2, 3)).cache()
    assert_same_rows(
        weights_df, [("B", 1), ("a", 2), ("hot", 3), ("void", 1), ("é", 2), (None, 3)]
    )
    allocations = SourceMixture(weights_df).allot(docs).collect()
    rows_by_source = defaultdict(list)
    for row in allocations:
        rows_by_source[row.source].append(row)
    assert (
        len(allocations) == len(make_corpus_rows())
        and max(row.copies for row in allocations) == 3
    )
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        sum(row.size for row in allocations)
    )
    for rows in rows_by_source.values():
        assert abs(sum(row.size * row.copies for row in rows) - rows[0].target) <= 20
    assert to_multiset(SourceMixture(weights_df, seed=1).allot(docs)) != to_multiset(
        allocations
    )

    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sample_df = SourceMixture(weights_df).sample(
            docs.repartition(5).selectExpr("*", "'stale' AS copy_no")
        )
        assert sample_df.columns == [*docs.columns, "copy_no"]
        expected = [
            (row.doc_id, copy_index + 1)
            for row in allocations
            for copy_index in range(row.copies)
        ]
        assert_same_rows(sample_df.select("doc_id", "copy_no"), expected)


def test_handles_duplicate_rows_long_texts_and_unweighted_sources(spark):
    rows = [(1, "w " * 200_000, "en", "a")] * 2 + [
        (2, "w " * 400_000, "en", "unlisted")
    ]
    weight_rows = [("a", 1.0), ("a", 1.0), ("absent", 5.0), ("unlisted", None)]
    weights_df = make_df(spark, "source string, weight double", weight_rows)
    assert_same_rows(
        SourceMixture(weights_df)
        .allot(make_documents_df(spark, rows))
        .select("doc_id", "copies"),
        [(1, 2), (1, 2), (2, 0)],
    )
    assert SourceMixture(weights_df).allot(make_documents_df(spark, [])).collect() == []
