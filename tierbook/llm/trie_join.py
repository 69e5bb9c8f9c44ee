"""Match 64-bit fingerprints within a Hamming distance using a binary trie self-join.

Nodes are traversed in pairs, and a pair is pruned once the Hamming distance between its prefixes exceeds the limit.
Fingerprints within distance k must match in at least one of k + 1 blocks of bits. The join therefore uses k + 1
tries, each with a different block rotated to the front. Within that block, a node is paired only with itself.

Spark expands the top levels of the tries until no node pair exceeds the per-task fingerprint limit. Each task then
traverses the remaining levels for its node pairs and returns only a spanning forest of the matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.llm.shipping import ship_library
from tierbook.operators.joins import lookup_join, union_all
from tierbook.operators.staging import materialize

FINGERPRINTS_PER_TASK = 1 << 20

_FINGERPRINT_BITS = 64
_LEVELS_PER_PASS = 4
_PAIRS_PER_STEP = 1 << 16
_NODE_PAIR_KEYS = ["trie", "depth", "low_node", "high_node"]


class _TrieForest:
    """Path-compressed tries over runs of sorted, distinct `keys`. Roots are stored first, in the order of `starts`.

    For each node, `first` is the index of its first key, `mask` covers the common prefix of its keys, and `child` is
    the index of the first of its two consecutive children, or -1 for a leaf.
    """

    def __init__(self, keys: np.ndarray, starts: np.ndarray):
        self.keys = keys
        first = starts
        last = np.append(starts[1:], len(keys)) - 1
        levels, node_count = [], 0
        while len(first):
            node_count += len(first)
            suffix_mask = keys[first] ^ keys[last]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> np.uint64(shift)
            is_branch = first < last
            levels.append(
                (
                    first,
                    ~suffix_mask,
                    np.where(
                        is_branch, node_count + 2 * (np.cumsum(is_branch) - 1), -1
                    ),
                )
            )
            first, last = first[is_branch], last[is_branch]
            split = self._first_with_bit(
                first, last, (suffix_mask ^ (suffix_mask >> np.uint64(1)))[is_branch]
            )
            first = np.column_stack([first, split]).ravel()
            last = np.column_stack([split - 1, last]).ravel()
        self.first, self.mask, self.child = map(np.concatenate, zip(*levels))

    def _first_with_bit(
        self, low: np.ndarray, high: np.ndarray, bit: np.ndarray
    ) -> np.ndarray:
        while (high - low > 1).any():
            mid = (low + high) // 2
            has_bit = self.keys[mid] & bit != 0
            low = np.where(has_bit, low, mid)
            high = np.where(has_bit, mid, high)
        return high

    def near_leaves(
        self, branch_nodes: np.ndarray, budget: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for all keys within distance `budget` that diverge at one of `branch_nodes`."""
        node_keys = self.keys[self.first]
        stack = [(self.child[branch_nodes], self.child[branch_nodes] + 1)]
        while stack:
            a, b = stack.pop()
            if len(a) > _PAIRS_PER_STEP:
                stack += zip(np.array_split(a, 2), np.array_split(b, 2))
                continue
            within_distance = (
                np.bitwise_count(
                    (node_keys[a] ^ node_keys[b]) & self.mask[a] & self.mask[b]
                )
                <= budget
            )
            a, b = a[within_distance], b[within_distance]
            a_is_shallower = self.mask[a] < self.mask[b]
            shallower = np.where(a_is_shallower, a, b)
            deeper = np.where(a_is_shallower, b, a)
            is_leaf_pair = self.child[shallower] < 0
            yield self.first[shallower[is_leaf_pair]], self.first[deeper[is_leaf_pair]]
            if not is_leaf_pair.all():
                child = self.child[shallower[~is_leaf_pair]]
                stack.append(
                    (
                        np.concatenate([child, child + 1]),
                        np.tile(deeper[~is_leaf_pair], 2),
                    )
                )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each pair in `a` and `b`, updating `roots` in place to each set's minimum member."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_pair_offsets(members: pa.Table) -> np.ndarray:
    key_changed = np.any(
        [np.diff(members[name].to_numpy()) != 0 for name in _NODE_PAIR_KEYS], axis=0
    )
    return np.flatnonzero(np.append(True, key_changed))


def _rebatch_by_node_pair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no node pair is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        members = pa.Table.from_batches([*buffered, batch])
        last_start = _find_pair_offsets(members)[-1]
        if last_start:
            yield members.slice(0, last_start)
        buffered = members.slice(last_start).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_spanning_edges(
    budget: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for members in _rebatch_by_node_pair(batches):
        starts = _find_pair_offsets(members)
        forest = _TrieForest(members["key"].to_numpy().view(np.uint64), starts)
        # Keys from two different nodes diverge at the root; matches within a node are handled by its self-pair.
        should_search = (
            members["low_node"].to_numpy() == members["high_node"].to_numpy()
        )[forest.first]
        should_search[: len(starts)] = True
        roots = np.arange(len(members))
        for a, b in forest.near_leaves(
            np.flatnonzero(should_search & (forest.child >= 0)), budget
        ):
            _union_sets(roots, a, b)
        has_parent = roots != np.arange(len(members))
        fingerprints = members["fingerprint"].to_numpy()
        yield pa.record_batch(
            {"a": fingerprints[roots[has_parent]], "b": fingerprints[has_parent]}
        )


def _node_at_depth(depth: int) -> Column:
    """Return the first `depth` bits of `key`, which identify its trie node at that depth."""
    return F.shiftrightunsigned("key", _FINGERPRINT_BITS - depth)


def _with_node_pair_keys(members: DataFrame, depth: int) -> DataFrame:
    """Add the key columns identifying the pair formed by each member's node and its `partner` node."""
    nodes = _node_at_depth(depth), F.col("partner")
    return members.withColumns(
        {
            "depth": F.lit(depth),
            "low_node": F.least(*nodes),
            "high_node": F.greatest(*nodes),
        }
    )


def _expand_partner_nodes(
    members: DataFrame, depth: int, levels: int, budget: int
) -> DataFrame:
    """Pair each member with the existing descendants of its partner node that are within distance `budget`."""
    member_node = _node_at_depth(depth + levels)
    first_child = F.shiftleft("partner", levels)
    children = members.select(
        "trie",
        "fingerprint",
        "key",
        F.explode(F.sequence(first_child, first_child + (2**levels - 1))).alias(
            "partner"
        ),
    )
    candidates = children.filter(
        F.bit_count(member_node.bitwiseXOR(F.col("partner"))) <= budget
    )
    existing_nodes = members.select("trie", member_node.alias("partner")).distinct()
    return materialize(
        lookup_join(candidates, existing_nodes, ["trie", "partner"], "left_semi"),
        "trie-members",
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    task_fingerprints: int = FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Return edges `(a, b)` that give the same connected components as all pairs within `max_distance`.

    The input must be materialized and have distinct `fingerprint` values.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS or task_fingerprints < 2:
        raise ValueError(
            "max_distance must be from 0 to 63, and task_fingerprints at least 2"
        )
    ship_library(fingerprints.sparkSession)
    depth = _FINGERPRINT_BITS // (max_distance + 1)
    rotations = [
        F.shiftleft("fingerprint", trie * depth).bitwiseOR(
            F.shiftrightunsigned("fingerprint", -trie * depth % _FINGERPRINT_BITS)
        )
        for trie in range(max_distance + 1)
    ]
    keys = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*rotations)).alias("trie", "key")
    )
    members = _with_node_pair_keys(
        keys.withColumn("partner", _node_at_depth(depth)), depth
    )
    finalized = []
    while True:
        pair_sizes = members.groupBy(*_NODE_PAIR_KEYS).count()
        oversized_pairs = materialize(
            pair_sizes.filter(F.col("count") > task_fingerprints), "crowded-nodes"
        )
        if oversized_pairs.isEmpty():
            break
        finalized.append(
            lookup_join(members, oversized_pairs, _NODE_PAIR_KEYS, "left_anti")
        )
        levels = min(_LEVELS_PER_PASS, _FINGERPRINT_BITS - depth)
        expanded = _expand_partner_nodes(
            lookup_join(members, oversized_pairs, _NODE_PAIR_KEYS, "left_semi"),
            depth,
            levels,
            max_distance,
        )
        depth += levels
        members = _with_node_pair_keys(expanded, depth)
    partitioned = (
        union_all([*finalized, members]).drop("partner").repartition(*_NODE_PAIR_KEYS)
    )
    sorted_members = partitioned.sortWithinPartitions(*_NODE_PAIR_KEYS, "key")
    return sorted_members.mapInArrow(
        partial(_find_spanning_edges, max_distance), "a bigint, b bigint"
    )
