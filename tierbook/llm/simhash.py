"""Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.llm.columns import pack_rows, row_key, text_or_empty, merge_join_decisions
from tierbook.llm.shipping import ship_library
from tierbook.llm.trie_join import find_near_duplicate_edges
from tierbook.operators.graphs import connected_components
from tierbook.operators.joins import lookup_join
from tierbook.operators.staging import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), ">u8")):
        bit_votes += 2 * np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(
            axis=0, dtype=np.int32
        ) - len(batch)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)


def simhash_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a non-null `text`.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, counting duplicates. Words are split
    on ASCII whitespace and only A-Z are lowercased. A text with fewer than `shingle_words` words forms a single
    shingle, and a text with no words has a fingerprint of zero.
    """

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash_udf(text.cast("binary"))


def _cluster_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `row_key`, `fingerprint` and `leader` (the minimum row key in its cluster).

    Fingerprints are deduplicated before the join, so any number of exact duplicates forms a single graph node.
    """
    ship_library(docs.sparkSession)
    fingerprints = docs.select(
        row_key(),
        simhash_fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("row_key").alias("first")),
        "distinct-fingerprints",
    )
    components = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    nodes = materialize(
        lookup_join(distinct, components, "fingerprint"), "fingerprint-components"
    )
    connected = nodes.filter(F.isnotnull("component"))
    leaders = connected.groupBy("component").agg(F.min("first").alias("leader"))
    clustered = lookup_join(connected, leaders, "component").select(
        "fingerprint", "leader"
    )
    isolated = nodes.filter(F.isnull("component")).select(
        "fingerprint", F.col("first").alias("leader")
    )
    return lookup_join(fingerprints, clustered.unionByName(isolated), "fingerprint")


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum ID in its connected component).

    Documents are connected if their fingerprints differ in at most `max_distance` bits. Null texts and texts with no
    words are clustered like any other. Rows with a null ID are included; a cluster of only such rows has a null
    `component_id`. Duplicate rows share a cluster. Long texts are not truncated, empty input returns no rows, and
    extra columns are ignored.
    """
    clustered = _cluster_by_fingerprint(docs, shingle_words, max_distance)
    return clustered.select(
        "row_key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `cluster_near_duplicates` cluster: the one with the smallest ID, nulls last.

    Ties are broken by the lowest text hash, then by the lowest hash of the whole row.
    """
    key_counts = (
        _cluster_by_fingerprint(docs, shingle_words, max_distance)
        .groupBy("row_key", "leader")
        .count()
    )
    is_leader = F.col("row_key") == F.col("leader")
    duplicates = key_counts.filter(~is_leader | (F.col("count") > 1)).select(
        "row_key", is_leader.alias("leads")
    )
    duplicates = materialize(duplicates, "near-duplicates")
    rows = pack_rows(docs, row_key())
    deduplicated = merge_join_decisions(rows, duplicates, how="left_anti")
    if not duplicates.filter("leads").isEmpty():
        tied_leaders = merge_join_decisions(
            rows, duplicates.filter("leads"), how="left_semi"
        ).groupBy("row_key")
        deduplicated = deduplicated.unionByName(
            tied_leaders.agg(
                F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
            )
        )
    return deduplicated.select("row.*")
