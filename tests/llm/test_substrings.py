import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tierbook.llm.prefix_free import PrefixFreeParse
from tierbook.llm.queries import repeated_substrings
from tierbook.llm.spans import merge_spans
from tierbook.llm.substrings import SHARD_BYTES, remove_duplicate_substrings

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from(b"\x00a\xff"), min_size=1, max_size=60
).map(bytes)


def brute_force_duplicate_spans(texts, length):
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        yield [match.span() for match in re.finditer(b"x+", duplicate_mask)]


def assert_matches_brute_force(result_df, rows, length):
    texts = [(text or "").encode() for _, text in rows]
    expected = []
    for (doc_id, _), text, spans in zip(
        rows, texts, brute_force_duplicate_spans(texts, length)
    ):
        kept_bytes = bytearray(text)
        for start, stop in reversed(spans):
            del kept_bytes[start:stop]
        expected.append((doc_id, len(text), spans, bytes(kept_bytes)))
    assert_same_rows(
        [
            (*row[:2], list(map(tuple, row.spans)), bytes(row.kept))
            for row in result_df.collect()
        ],
        expected,
    )


def brute_force_duplicate_passages(texts, length):
    return brute_force_duplicate_spans(
        [tuple(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for text in texts], length
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=5),
    st.integers(1, 25),
    st.integers(1, 4),
    st.integers(1, 6),
)
def test_prefix_free_parse_suffix_array_and_spans_match_brute_force(
    parts, depth, trigger_bytes, modulus
):
    texts = [*parts, b"".join(parts)[1:] + parts[0]]
    parse = PrefixFreeParse(texts, trigger_bytes, modulus)
    concatenated = b"".join(texts)
    positions, equals_next = parse.suffix_array(depth)
    prefixes = [concatenated[position : position + depth] for position in positions]
    assert prefixes == sorted(
        text[start : start + depth]
        for text in texts
        for start in range(len(text) - depth + 1)
    )
    assert equals_next.tolist() == [a == b for a, b in zip(prefixes, prefixes[1:])]
    spans = list(parse.repeated_spans(depth))
    merged = [
        merge_spans(span[1:] for span in spans if span[0] == text_index)
        for text_index in range(len(texts))
    ]
    assert merged == list(brute_force_duplicate_spans(texts, depth))


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 3000])
def test_substring_deduplication_matches_brute_force(spark, shard_bytes):
    rng = random.Random(1)
    passage = generate_text(0, 200)
    texts = [*EDGE_CASE_TEXTS, "a" * 400, "b" * 401, "é😀" * 5000]
    texts += [
        f"<{passage[:399]}>",
        f"[{generate_text(1, 90)[:400]}]",
        generate_text(1, 90),
    ]
    texts += [
        f"{generate_text(2, 100)} and again {generate_text(2, 100)}",
        generate_text(3, 40),
        generate_text(3, 40),
        generate_text(4, 50_000) + passage,
    ]
    texts += [generate_text(4, 50_000)[(1 << 18) - 200 :][:420]]
    for seed in range(10, 70):
        start = rng.randrange(500)
        texts.append(
            generate_text(seed, 30)
            + passage[start : start + rng.randint(380, 600)]
            + generate_text(-seed, 30)[::-1]
        )
    rows = [
        *enumerate(texts),
        (500, generate_text(5, 99)),
        (500, generate_text(5, 99)),
        (500, generate_text(6, 99)),
        (None, passage),
    ]
    assert_matches_brute_force(
        remove_duplicate_substrings(
            make_documents_df(spark, rows), shard_bytes=shard_bytes
        ),
        rows,
        400,
    )


def test_handles_short_duplicates_and_empty_input(spark):
    rows = [(seed, generate_text(seed, 60, 3)) for seed in range(30)]
    assert_matches_brute_force(
        remove_duplicate_substrings(make_documents_df(spark, rows), min_bytes=25),
        rows,
        25,
    )
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_query_flags_documents_with_removed_bytes_regardless_of_length(spark, tmp_path):
    passage = generate_text(0, 90)[:400]
    too_short = generate_text(1, 90)[:399]
    unique = generate_text(2, 500)
    cases = [
        (f"<{passage}>", "<>", 1),
        (f"é{passage}|{passage}]", "é|]", 2),
        ("b" * 401, "", 1),
        (None, "", 0),
    ]
    cases += [
        (text, text, 0) for text in (f"<{too_short}>", f"[{too_short}]", unique, "")
    ]
    rows, expected = [], []
    passages = list(brute_force_duplicate_passages([text for text, _, _ in cases], 51))
    assert [bool(spans) for spans in passages] == [
        True,
        True,
        False,
        False,
        True,
        True,
        False,
        False,
    ]
    for doc_id, (text, kept_text, n_spans) in enumerate(cases):
        n_bytes = len((text or "").encode())
        kept_bytes = kept_text.encode()
        rows.append((doc_id, text))
        n_words = sum(stop - start for start, stop in passages[doc_id])
        removal_stats = (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            n_spans,
            sha256(kept_bytes).hexdigest(),
        )
        expected.append((*removal_stats, n_spans > 0 or n_words > 0, n_words))
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = repeated_substrings(spark, str(tmp_path))
    assert (
        result_df.columns
        == "doc_id n_bytes n_removed n_spans kept_sha256 has_repeats n_repeated_words".split()
    )
    assert_same_rows(result_df, expected)


def test_query_reports_passages_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    passage = generate_text(0, 51)
    fifty_words = generate_text(1, 50)
    texts = [
        f"a {passage} b",
        "c\n" + passage.replace(" ", "\r\n"),
        f"d {fifty_words} e",
        f"f {fifty_words} g",
        generate_text(2, 500),
    ]
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = repeated_substrings(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "has_repeats", "n_repeated_words"
    )
    assert_same_rows(
        result_df,
        [
            (0, 0, True, 51),
            (1, 0, True, 51),
            (2, 0, False, 0),
            (3, 0, False, 0),
            (4, 0, False, 0),
        ],
    )


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 1000])
def test_duplicate_passages_match_brute_force(spark, shard_bytes):
    rng = random.Random(2)
    words = generate_text(0, 120).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 51,
        "b " * 52,
        "é\u00a0😀 x\x0b" * 400,
        f"{generate_text(1, 60)} and again {generate_text(1, 60)}",
    ]
    texts += [
        generate_text(2, 30),
        generate_text(3, 30),
        f"{generate_text(2, 30)} {generate_text(3, 30)}",
    ]
    for seed in range(10, 70):
        start = rng.randrange(40)
        excerpt = rng.choice([" ", "\t", " \n"]).join(
            words[start : start + rng.randint(45, 80)]
        )
        texts.append(
            f"{generate_text(seed, 30)} {excerpt} {generate_text(seed + 100, 30)}"
        )
    rows = [
        *enumerate(texts),
        (500, generate_text(5, 55)),
        (500, generate_text(5, 55)),
        (500, generate_text(6, 55)),
        (None, generate_text(0, 120)),
    ]
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, rows), shard_bytes=shard_bytes, passage_words=51
    )
    doc_ids, texts = zip(*rows)
    expected = list(zip(doc_ids, brute_force_duplicate_passages(texts, 51)))
    assert_same_rows(
        [(row.doc_id, list(map(tuple, row.passages))) for row in result_df.collect()],
        expected,
    )
    assert_matches_brute_force(result_df, rows, 400)
