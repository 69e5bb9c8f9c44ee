import random
from collections import defaultdict

from tests.helpers import assert_same_rows, make_df, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql_statement,
    make_documents_df,
    generate_text,
)
from tierbook.llm.line_index import LineIndex
from tierbook.llm.lines import (
    dedup_lines,
    drop_frequent_lines,
    drop_indexed_lines,
    compute_line_hashes,
)
from tierbook.llm.queries import frequent_lines
from tierbook.llm.sql import read_corpus_sql


def key(line):
    return line.encode().strip().lower().decode()


def test_keeps_frequent_lines_only_in_document_with_largest_id(spark):
    rng = random.Random(1)
    line_pool = [generate_text(seed, 10) for seed in range(25)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
    ]
    formatters = (
        str,
        lambda line: line.encode().upper().decode(),
        lambda line: f" \t{line}\r",
    )
    texts = [
        "\n".join(rng.choice(formatters)(line) for line in rng.choices(line_pool, k=4))
        for _ in range(40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *["\n".join(generate_text(seed, 10) for seed in range(100, 5100))] * 5,
    ]
    rows = [
        *enumerate(texts),
        *[(-7, generate_text(99, 10))] * 6,
        (-8, generate_text(99, 10)),
        (None, generate_text(100, 10)),
        (3, line_pool[0]),
    ]
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[key(line)] |= {doc_id} - {None}

    def should_keep_line(doc_id, line):
        return (
            len(key(line)) < 40
            or len(doc_ids_by_line[key(line)]) < 5
            or doc_id == max(doc_ids_by_line[key(line)])
        )

    deduplicated_rows = [
        (
            i,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep_line(i, line)
            ),
        )
        for i, text in rows
    ]
    docs = make_documents_df(spark, rows)
    result_df = drop_frequent_lines(docs)
    assert result_df.dtypes == docs.dtypes
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in deduplicated_rows
    ]
    assert_same_rows(result_df.select("doc_id", "text", "n_chars"), expected)


def test_index_compacts_runs_by_level_and_preserves_line_owner_from_first_batch(
    spark, tmp_path
):
    def make_batch_df(batch_no):
        lines = [
            (2 * batch_no, b"all"),
            (2 * batch_no + 1, b"all"),
            (2 * batch_no, bytes([batch_no])),
            (None, b"all"),
        ]
        return make_df(spark, "doc_id bigint, line_hash binary", lines)

    index = LineIndex(spark, str(tmp_path), fanout=2)
    run_layouts = []
    assert index.totals().collect() == []
    (tmp_path / "level0-batches0to0-buckets8-unfinished").mkdir()
    for batch_no in range(5):
        index.add(batch_no, make_batch_df(batch_no))
        run_layouts.append([(run.level, run.batches) for run in index.runs()])
    assert run_layouts == [
        [(0, 1)],
        [(1, 2)],
        [(1, 2), (0, 1)],
        [(2, 4)],
        [(2, 4), (0, 1)],
    ]

    reopened_index = LineIndex(spark, str(tmp_path), fanout=2)
    reopened_index.add(4, make_batch_df(4))
    plan = physical_plan(reopened_index.totals())
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    totals = [
        (bytes(line_hash), *rest)
        for line_hash, *rest in reopened_index.totals().collect()
    ]
    assert_same_rows(
        totals,
        [
            (b"all", 10, 1),
            *[(bytes([batch_no]), 1, 2 * batch_no) for batch_no in range(5)],
        ],
    )


def test_drops_line_from_batch_that_reaches_frequency_threshold(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    footer = generate_text(1, 12)
    for batch_no, doc_ids in enumerate([(1, 2, 3), (4, 5)]):
        batch_df = make_documents_df(
            spark, [(doc_id, f"own\n{footer}") for doc_id in doc_ids]
        )
        index.add(batch_no, compute_line_hashes(batch_df))
        result_df = (
            drop_indexed_lines(batch_df, compute_line_hashes(batch_df), index)
            .select("kept_text")
            .distinct()
        )
        assert_same_rows(result_df, [("own" if batch_no else f"own\n{footer}",)])


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, []), batches=2).collect() == []


def test_frequent_lines_matches_reference_sql(spark, sample_dir):
    assert_matches_sql_statement(
        frequent_lines(spark, sample_dir),
        sample_dir,
        "documents",
        read_corpus_sql("frequent_lines"),
    )
