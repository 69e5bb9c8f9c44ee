"""Suffix array construction for one text shard using prefix-free parsing (Boucher et al., 2019).

The text is split into phrases that run from one trigger, a short string selected by its rolling hash, to the end of
the next. Phrase suffixes longer than a trigger form a prefix-free set. Two text suffixes can therefore be compared by
their phrase suffixes, with ties broken by the parse suffixes that follow. Repetitive text has a small dictionary and
a short parse, and only those two are suffix-sorted.

Only repeats of a given length are needed, so suffixes are sorted only to that depth. Lengths and positions are in
symbols, which are one byte wide unless `symbol_bytes` is set to two or four.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

TRIGGER_LENGTH = 8
MEAN_PHRASE_LENGTH = 48

_HASH_BASE = 0x9E3779B97F4A7C15
_KEY_BITS = 63
_COMPARISON_BATCH_SIZE = 4096


def doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the offsets that grow a window from `width` to `target_width`, at most doubling it at each step."""
    while width < target_width:
        step = min(width, target_width - width)
        yield step
        width += step


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of every window of `width` symbols. Only the high bits are well mixed."""
    hashes = (data + np.uint64(1)) * np.uint64(_HASH_BASE)
    for step in doubling_steps(1, width):
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_BASE, step, 1 << 64)) + hashes[step:]
        )
    return hashes


def _rank_suffixes(
    keys: np.ndarray, width: int, ends: np.ndarray, depth: int
) -> np.ndarray:
    """Rank all suffixes by their first `depth` symbols using prefix doubling; ties share a rank.

    `keys` orders the suffixes by their first `width` symbols, and `ends` holds the end offset of each suffix's string.
    Each pass sorts only the suffixes that are still tied.
    """
    size = len(keys)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    sorted_positions = np.arange(size)
    while True:
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[tied] = np.maximum.accumulate(
            np.where(is_group_start, sorted_positions, 0)
        )
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True)) & (
            tied + width <= ends[tied]
        )
        tied = tied[still_tied]
        sorted_positions = sorted_positions[still_tied]
        if width >= depth or not len(tied):
            return ranks
        step = min(width, depth - width)
        next_ranks = np.where(
            tied + step < ends[tied], ranks.take(tied + step, mode="clip") + 1, 0
        )
        keys = ranks[tied] * (size + 1) + next_ranks
        width = width + step


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of `values` in each non-empty range, using two overlapping power-of-two blocks."""
    minima = np.zeros(len(starts), np.int64)
    sizes = stops - starts
    block_size = 1
    while block_size <= sizes.max(initial=0):
        range_indices = np.flatnonzero(sizes // block_size == 1)
        minima[range_indices] = np.minimum(
            values[starts[range_indices]], values[stops[range_indices] - block_size]
        )
        values = np.minimum(values[:-block_size], values[block_size:])
        block_size = 2 * block_size
    return minima


class _ConcatenatedStrings:
    """Non-empty strings in one buffer, with their start offsets and, for each symbol, its string's end offset."""

    def __init__(self, strings: Sequence[bytes], symbol_bytes: int):
        sizes = np.fromiter(map(len, strings), np.int64, len(strings)) // symbol_bytes
        self.joined = b"".join(strings)
        self.data = np.frombuffer(self.joined, f"<u{symbol_bytes}")
        self.starts = np.cumsum(sizes) - sizes
        self.ends = np.repeat(self.starts + sizes, sizes)
        self.remaining = self.ends - np.arange(len(self.data))

    def suffix_ranks(self, depth: int) -> np.ndarray:
        symbol_bits = 8 * self.data.itemsize + 1
        width = min(_KEY_BITS // symbol_bits, depth)
        symbols = np.pad(self.data + np.int16(1), (0, width))
        keys = np.zeros(len(self.data), np.int64)
        for offset in range(width):
            keys = keys << symbol_bits | np.where(
                offset < self.remaining, symbols[offset : offset + len(keys)], 0
            )
        return _rank_suffixes(keys, width, self.ends, depth)

    def shared_bytes(self, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
        """Return longest common prefix (LCP) lengths of the suffixes at `a` and `b`, capped at `depth` symbols."""
        windows = sliding_window_view(np.pad(self.data, (0, depth)), depth)
        lcp = np.minimum(self.remaining[a], self.remaining[b])
        for start in range(0, len(a), _COMPARISON_BATCH_SIZE):
            batch = slice(start, start + _COMPARISON_BATCH_SIZE)
            mismatches = windows[a[batch]] != windows[b[batch]]
            lcp[batch] = np.minimum(
                lcp[batch],
                np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth),
            )
        return lcp


class PrefixFreeParse:
    """A `dictionary` of the distinct phrases in non-empty `texts`, and a `parse` encoding the texts as phrase ids."""

    def __init__(
        self,
        texts: Sequence[bytes],
        trigger_length: int = TRIGGER_LENGTH,
        modulus: int = MEAN_PHRASE_LENGTH,
        symbol_bytes: int = 1,
    ):
        self.text = text = _ConcatenatedStrings(texts, symbol_bytes)
        triggers = np.flatnonzero(
            (rolling_hashes(text.data, trigger_length) >> np.uint64(32))
            % np.uint64(modulus)
            == 0
        )
        self.starts = np.union1d(
            text.starts, triggers[text.remaining[triggers] >= trigger_length]
        )
        self.next_starts = np.append(self.starts[1:], len(text.data))
        self.stops = np.minimum(
            self.next_starts + trigger_length, text.ends[self.starts]
        )
        phrase_ids: dict[bytes, int] = {}
        bounds = zip(
            (self.starts * symbol_bytes).tolist(), (self.stops * symbol_bytes).tolist()
        )
        phrases = (text.joined[start:stop] for start, stop in bounds)
        self.parse = np.array(
            [phrase_ids.setdefault(phrase, len(phrase_ids)) for phrase in phrases]
        )
        self.dictionary = _ConcatenatedStrings(list(phrase_ids), symbol_bytes)

    def suffix_array(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Build the suffix array of all suffixes with at least `depth` symbols.

        Returns their positions in suffix order, and whether each shares its first `depth` symbols with the next.
        """
        dictionary_ranks = self.dictionary.suffix_ranks(depth)
        entry_starts = self.dictionary.starts[self.parse]
        parse_ends = np.searchsorted(self.starts, self.text.ends[self.starts])
        parse_order = np.argsort(
            _rank_suffixes(dictionary_ranks[entry_starts], 1, parse_ends, depth)
        )
        parse_ranks = np.argsort(parse_order)
        parse_lcp = self.text.shared_bytes(
            self.starts[parse_order[:-1]], self.starts[parse_order[1:]], depth
        )

        positions = np.flatnonzero(self.text.remaining >= depth)
        phrase_index = np.searchsorted(self.starts, positions, "right") - 1
        head_rank = dictionary_ranks[
            entry_starts[phrase_index] + positions - self.starts[phrase_index]
        ]
        tail_rank = parse_ranks.take(phrase_index + 1, mode="clip")
        order = np.argsort(head_rank * len(self.parse) + tail_rank)
        positions = positions[order]
        phrase_index = phrase_index[order]
        head_rank = head_rank[order]
        tail_rank = tail_rank[order]

        matches_next = head_rank[:-1] == head_rank[1:]
        spanning = np.flatnonzero(
            matches_next & (self.stops[phrase_index] - positions < depth)[:-1]
        )
        head_length = self.next_starts[phrase_index[spanning]] - positions[spanning]
        matches_next[spanning] = (
            head_length
            + _range_minima(parse_lcp, tail_rank[spanning], tail_rank[spanning + 1])
            >= depth
        )
        return positions, matches_next

    def repeated_spans(self, length: int) -> Iterator[tuple[int, int, int]]:
        """Return `(text index, start, stop)` for each run of `length`-symbol substrings that occur more than once."""
        positions, matches_next = self.suffix_array(length)
        is_repeated = np.zeros(len(self.text.data), bool)
        is_repeated[positions[:-1][matches_next]] = is_repeated[
            positions[1:][matches_next]
        ] = True
        run_continues = (
            is_repeated[:-1] & is_repeated[1:] & (self.text.remaining[:-1] > 1)
        )
        run_starts = np.flatnonzero(is_repeated & ~np.append(False, run_continues))
        run_ends = np.flatnonzero(is_repeated & ~np.append(run_continues, False))
        text_indices = np.searchsorted(self.text.starts, run_starts, "right") - 1
        offsets = self.text.starts[text_indices]
        return zip(
            text_indices.tolist(),
            (run_starts - offsets).tolist(),
            (run_ends + length - offsets).tolist(),
        )
