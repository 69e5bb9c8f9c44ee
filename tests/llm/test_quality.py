import re
from collections import Counter

from tests.helpers import assert_same_rows, make_df, physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tierbook.llm.__main__ import main
from tierbook.llm.quality import (
    BASE_POLICY,
    RULE_BITS,
    compute_rule_ablations,
    apply_policy,
    compute_quality_metrics,
    drop_low_quality,
)

# Synthetic low-quality texts, each designed to fail exactly one rule.
FAILING_TEXT_BY_RULE = {
    "too_few_words": generate_text(1, 19),
    "repeated_windows": f"{generate_text(2, 30)} {generate_text(2, 30)}",
    "many_symbols": generate_text(3, 40).replace(" ", "# "),
    "repeated_lines": "\n".join([generate_text(4, 200), *["again"] * 6]),
    "odd_word_length": " ".join(word * 5 for word in generate_text(5, 40).split()),
    "few_letters": " ".join(str(number) for number in range(1000, 1040)),
    "mostly_capitals": generate_text(6, 40).upper(),
    "bullet_list": "\n".join(f"- {generate_text(seed, 9)}" for seed in range(5)),
    "cut_off_lines": "\n".join(f"{generate_text(seed, 9)}..." for seed in range(5)),
    "too_many_words": generate_text(7, 100_001),
}


def compute_reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(text.count(symbol) for symbol in "#*$%&|<>")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *FAILING_TEXT_BY_RULE.values(),
        "a " * 8,
        "a " * 9,
        "x\nx \nx\n \n \n<&>",
        generate_text(8, 150_000, 4),
    ]
    texts += [generate_text(seed, 10 * seed, 2) for seed in range(12)]
    rows = [*enumerate(texts), (4, "one"), (None, "no id")]
    metrics_df = compute_quality_metrics(make_documents_df(spark, rows))
    result_df = metrics_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(
        result_df,
        [(doc_id, *compute_reference_metrics(text or "")) for doc_id, text in rows],
    )


def test_each_rule_sets_its_failure_bit_and_policies_enforce_selected_rules(spark):
    docs = make_documents_df(
        spark,
        [
            (0, generate_text(0, 20)),
            (1, None),
            *[(RULE_BITS[rule], text) for rule, text in FAILING_TEXT_BY_RULE.items()],
        ],
    )
    metrics_df = compute_quality_metrics(docs).cache()
    assert all(row.failure_bits == row.doc_id for row in metrics_df.collect())
    assert {
        row.doc_id
        for row in apply_policy(metrics_df, BASE_POLICY).filter("NOT kept").collect()
    } == {1, 2}
    assert_same_rows(
        apply_policy(metrics_df).filter("kept").select("doc_id", "policy_version"),
        [(0, 2), (512, 2)],
    )
    assert_same_rows(drop_low_quality(docs), docs.filter("doc_id IN (0, 512)"))


def test_ablations_measure_marginal_impact_of_each_rule(spark):
    too_short_bit = RULE_BITS["too_few_words"]
    symbols_bit = RULE_BITS["many_symbols"]
    too_long_bit = RULE_BITS["too_many_words"]
    rows = [
        (0, 50),
        (too_short_bit, 5),
        (too_short_bit, 6),
        (too_short_bit | symbols_bit, 7),
        (too_long_bit, 200_000),
    ]
    assert_same_rows(
        compute_rule_ablations(
            make_df(spark, "failure_bits bigint, n_words bigint", rows)
        ),
        [
            ("too_few_words", True, 3, 2, 11, [], ["many_symbols"]),
            ("many_symbols", True, 1, 0, 0, ["too_few_words"], ["too_few_words"]),
            ("too_many_words", False, 1, 1, 200_000, [], []),
        ],
    )


def test_empty_input_produces_no_ablations(spark):
    assert (
        compute_rule_ablations(
            compute_quality_metrics(make_documents_df(spark, []))
        ).collect()
        == []
    )


def test_quality_metrics_split_text_once_without_shuffle(spark, sample_dir):
    metrics_df = compute_quality_metrics(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    plan = physical_plan(apply_policy(metrics_df).filter("kept"))
    assert plan.count("split(") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_cli_keeps_high_quality_and_rejects_low_quality_documents(
    spark, sample_dir, tmp_path
):
    main(["quality_verdicts", sample_dir, "--save", f"{tmp_path}/verdicts"])
    verdicts_df = spark.read.parquet(f"{tmp_path}/verdicts").filter("NOT base_failed")
    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    pass_rate_by_label = dict(
        labelled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.1
