"""Split texts into overlapping segments so that identical substrings are always assigned to the same shard.

A window's anchor is its minimizer: the smallest hash among its substrings that are `slack` symbols shorter. Identical
windows therefore have the same anchor. Adjacent windows usually share a minimizer, and together they form a segment.
The minimizer is at a different offset in each of those windows, so no window repeats within a segment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tierbook.llm.prefix_free import doubling_steps, rolling_hashes

_BLOCK_SYMBOLS = 1 << 18
_ROWS_PER_BATCH = 1 << 15


def _iter_anchored_spans(
    text: np.ndarray, length: int, slack: int
) -> Iterator[tuple[int, int, int]]:
    """Yield `(start, stop, anchor)` for each segment."""
    offset_mask = np.uint64((1 << (_BLOCK_SYMBOLS + length).bit_length()) - 1)
    for offset in range(0, len(text) - length + 1, _BLOCK_SYMBOLS):
        block = text[offset : offset + _BLOCK_SYMBOLS + length - 1]
        hashes = rolling_hashes(block, length - slack)
        minimizers = hashes & ~offset_mask | np.arange(len(hashes), dtype=np.uint64)
        for step in doubling_steps(1, slack + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        starts = [0, *(np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist()]
        anchors = hashes[minimizers[starts] & offset_mask].view(np.int64).tolist()
        for start, next_start, anchor in zip(
            starts, [*starts[1:], len(minimizers)], anchors
        ):
            yield offset + start, offset + next_start + length - 1, anchor


def _iter_segments(
    text: bytes, length: int, slack: int, symbol_bytes: int
) -> Iterator[list]:
    """Yield `[start, stop, reach, anchor, digest]` rows, collapsing runs of identical segments in periodic text."""
    run = None
    for start, stop, anchor in _iter_anchored_spans(
        np.frombuffer(text, f"<u{symbol_bytes}"), length, slack
    ):
        digest = xxhash.xxh3_128_digest(
            text[start * symbol_bytes : stop * symbol_bytes]
        )
        if run and run[4] == digest:
            run[2] = stop
            continue
        if run:
            yield run
        run = [start, stop, stop, anchor, digest]
    if run:
        yield run


def _segment_batches(
    length: int, slack: int, symbol_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple] = []
        for row_index, text in enumerate(batch["bytes"]):
            rows += (
                (row_index, *segment)
                for segment in _iter_segments(text.as_py(), length, slack, symbol_bytes)
            )
            if rows and (len(rows) >= _ROWS_PER_BATCH or row_index == len(batch) - 1):
                row_indices, *columns = map(pa.array, zip(*rows))
                column_names = ["piece", "start", "stop", "reach", "anchor", "digest"]
                yield pa.record_batch(
                    [batch["piece"].take(row_indices), *columns], column_names
                )
                rows = []


def split_into_segments(
    chunks: DataFrame, length: int, slack: int, symbol_bytes: int = 1
) -> DataFrame:
    """Split each chunk's `bytes` into segments covering its `length`-symbol windows, returning metadata only.

    Each row has the chunk id `piece`, `start` and `stop` offsets within the chunk, the `anchor` and a 128-bit `digest`
    of the segment's bytes. If `reach` exceeds `stop`, identical segments repeat up to that offset. Offsets are in
    symbols of `symbol_bytes` bytes.
    """
    chunk_id_type = chunks.schema["piece"].dataType.simpleString()
    schema = f"piece {chunk_id_type}, start bigint, stop bigint, reach bigint, anchor bigint, digest binary"
    return chunks.select("piece", "bytes").mapInArrow(
        partial(_segment_batches, length, slack, symbol_bytes), schema
    )
