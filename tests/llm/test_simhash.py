import random
from itertools import combinations

import pytest
import xxhash

from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tierbook.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from tierbook.llm.trie_join import FINGERPRINTS_PER_TASK, find_near_duplicate_edges
from tierbook.session import changed_settings


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def compute_reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
        )
    )


def compute_reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_hamming_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    ("distance", "task_fingerprints"),
    [(3, FINGERPRINTS_PER_TASK), (3, 150), (5, FINGERPRINTS_PER_TASK)],
)
def test_trie_join_components_match_brute_force(spark, distance, task_fingerprints):
    rng, fingerprints = random.Random(distance), set()
    for centre, size in [
        (0, 600),
        (2**64 - 1, 40),
        *[(rng.getrandbits(64), 6) for _ in range(100)],
    ]:
        for _ in range(size):
            flipped_bits = rng.sample(range(64), rng.randint(2 if size > 6 else 0, 5))
            fingerprints.add(
                to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
            )
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(fingerprint,) for fingerprint in fingerprints]
    )
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        edges = find_near_duplicate_edges(
            fingerprints_df, distance, task_fingerprints
        ).collect()
    assert compute_reference_components(
        fingerprints, edges
    ) == compute_reference_components(
        fingerprints, brute_force_hamming_pairs(fingerprints, distance)
    )


def test_clusters_match_brute_force_and_deduplication_keeps_one_row_per_cluster(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 70_000),
        generate_text(2, 50),
        generate_text(2, 50).upper().replace(" ", "\n\t"),
    ]
    texts += [generate_text(3, 300 + 3 * step) for step in range(40)]
    rows = [
        *enumerate(texts),
        (90, generate_text(4, 9)),
        (90, generate_text(4, 9)),
        (90, generate_text(5, 9)),
        (None, "one"),
        (None, "alone"),
    ]
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    clusters = compute_reference_components(
        fingerprints, brute_force_hamming_pairs(set(fingerprints), 3)
    )
    assert max(map(len, clusters.values())) > 5

    def get_min_doc_id(cluster):
        return min(
            (
                row[0]
                for row, fingerprint in zip(rows, fingerprints)
                if fingerprint in cluster and row[0] is not None
            ),
            default=None,
        )

    docs_df = make_documents_df(spark, rows)
    expected = [
        (row[0], fingerprint, get_min_doc_id(clusters[fingerprint]))
        for row, fingerprint in zip(rows, fingerprints)
    ]
    assert_same_rows(cluster_near_duplicates(docs_df), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(get_min_doc_id(cluster),) for cluster in set(clusters.values())],
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
