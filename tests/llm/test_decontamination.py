import re

import pytest

from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tierbook.llm.decontamination import (
    MAX_AUTOMATON_BYTES,
    extract_benchmark_ngrams,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_ITEMS = [
    (2, generate_text(1, 40)),
    (10, generate_text(1, 20)),
    (10, "Ünï code"),
    (3, "one"),
    (4, None),
    (5, "?!"),
    (None, "two words"),
]
BENCHMARK_ITEMS += [
    (100 + seed, generate_text(seed, 4 + seed, 2)) for seed in range(14)
]


def make_benchmark_ngrams(spark, items):
    return extract_benchmark_ngrams(
        make_df(spark, "item_id bigint, text string", items)
    )


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text):
    doc_words = words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = words(item)
        ngram_size = min(len(item), 13)
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
            if item
        }
        for start in range(len(doc_words) - ngram_size + 1):
            if tuple(doc_words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
        bool(matched_positions) and 20 * len(matched_positions) >= len(doc_words),
    )


@pytest.mark.parametrize("max_bytes", [MAX_AUTOMATON_BYTES, 20_000])
def test_contamination_matches_brute_force_reference(spark, max_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 12),
        generate_text(1, 13).upper().replace(" ", "_, "),
        "ünï code",
        "Ünï CODE",
        "someone",
    ]
    texts += [
        f"one {generate_text(7, 19)}",
        f"one {generate_text(7, 20)}",
        f"{generate_text(9, 50_000)} {generate_text(1, 25)}",
    ]
    texts += [generate_text(seed, 300, 2) for seed in range(20)]
    rows = [
        *enumerate(texts),
        (4, "one"),
        (4, "two words"),
        (None, generate_text(1, 30)),
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_ngrams(spark, BENCHMARK_ITEMS),
        max_automaton_bytes=max_bytes,
    )
    assert_same_rows(
        result_df.drop("spans"),
        [(doc_id, *brute_force_contamination(text)) for doc_id, text in rows],
    )


def test_spans_locate_questions_and_answers_in_original_text(spark):
    benchmark_df = make_df(
        spark,
        "item_id bigint, question string, answer string",
        [(1, "What is a café?", "A small inn")],
    )
    text = "😀 Él: WHAT -- is a café!? Surely a small  inn."
    result = find_contamination(
        make_documents_df(spark, [(1, text)]),
        extract_benchmark_ngrams(benchmark_df, ["question", "answer"]),
    ).first()
    assert [text[span.start : span.stop] for span in result.spans] == [
        "WHAT -- is a café",
        "a small  inn",
    ]


def test_drops_only_contaminated_rows_and_handles_empty_inputs(spark):
    docs = make_documents_df(
        spark,
        [
            (1, generate_text(1, 30)),
            (2, generate_text(2, 30)),
            (2, generate_text(2, 30)),
            (3, None),
        ],
    )
    assert_same_rows(
        drop_contaminated(docs, make_benchmark_ngrams(spark, BENCHMARK_ITEMS)),
        docs.filter("doc_id > 1"),
    )
    assert_same_rows(drop_contaminated(docs, make_benchmark_ngrams(spark, [])), docs)
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_ngrams(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
