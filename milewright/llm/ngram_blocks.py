"""Vectorized sharding, serialization, merging and lookup of n-gram tables.

An n-gram table is an integer matrix with one column per n-gram. Its rows hold the context word ids, nearest first,
followed by the predicted word. Tables are shuffled as compressed blocks, a quarter the size of the equivalent rows.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from milewright.llm.batches import find_key_positions, find_run_starts
from milewright.llm.vocabulary import WordFrequencies


@dataclass(frozen=True)
class Layout:
    """Partitions n-grams by their nearest context word, so that a token's whole backoff chain is in one shard.

    To handle skew, a word too frequent for one shard is split across a grid of shards: the next context word selects
    the row and the predicted word selects the column. This spreads out both frequent contexts and frequent word pairs.
    Shards in the same column share bigrams, and shards in the same row share contexts.
    """

    heights: np.ndarray
    widths: np.ndarray
    plain_shards: int

    @classmethod
    def of(
        cls, frequencies: WordFrequencies, order: int, shard_tokens: int
    ) -> "Layout":
        """Build a layout with about ``shard_tokens`` training tokens per shard."""
        hot_word_counts = frequencies.of(
            np.arange(
                frequencies.bounds[np.count_nonzero(frequencies.counts > shard_tokens)]
            )
        )
        shards_per_word = np.ceil(hot_word_counts / shard_tokens)
        heights = (
            np.floor(np.sqrt(shards_per_word))
            if order > 2
            else np.ones(len(shards_per_word))
        )
        plain_shards = max(
            1, math.ceil((frequencies.tokens - hot_word_counts.sum()) / shard_tokens)
        )
        return cls(
            heights.astype(np.int64),
            np.ceil(shards_per_word / heights).astype(np.int64),
            plain_shards,
        )

    @property
    def size(self) -> int:
        """The number of shards."""
        return self.plain_shards + int(self.heights @ self.widths)

    def shards_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's shard. Word ids are ranked by frequency, so round-robin balances the non-grid shards."""
        shards = ngrams[0] % self.plain_shards
        hot_idx = np.flatnonzero(ngrams[0] < len(self.widths))
        word_ids = ngrams[0, hot_idx]
        row = ngrams[1, hot_idx] % self.heights[word_ids]
        column = ngrams[-1, hot_idx] % self.widths[word_ids]
        shards[hot_idx] = (
            self._corners()[word_ids] + row * self.widths[word_ids] + column
        )
        return shards

    def cells(self, num_partitions: int) -> dict[str, np.ndarray]:
        """Map each shard to the first shard of its ``row`` and ``column``, and to its grid's partition (``part``)."""
        grid_sizes = self.heights * self.widths
        grid_start = np.r_[
            np.arange(self.plain_shards), np.repeat(self._corners(), grid_sizes)
        ]
        width = np.r_[
            np.ones(self.plain_shards, np.int64), np.repeat(self.widths, grid_sizes)
        ]
        shard = np.arange(len(grid_start))
        col_offset = (shard - grid_start) % width
        return {
            "shard": shard,
            "row": shard - col_offset,
            "column": grid_start + col_offset,
            "part": grid_start * num_partitions // len(grid_start),
        }

    def _corners(self) -> np.ndarray:
        grid_sizes = self.heights * self.widths
        return self.plain_shards + np.cumsum(grid_sizes) - grid_sizes


def build_ngrams(
    token_ids: np.ndarray, text_offsets: np.ndarray, order: int, boundary_id: int
) -> np.ndarray:
    """Return the n-gram ending at each token, padding the context at the start of each text with ``boundary_id``."""
    ngrams = np.stack(
        [*(np.roll(token_ids, distance) for distance in range(1, order)), token_ids]
    )
    for position in range(order - 1):
        ngrams[
            position:-1, text_offsets[:-1][np.diff(text_offsets) > position] + position
        ] = boundary_id
    return ngrams


def truncate_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Truncate each n-gram to its nearest ``order - 1`` context words and its predicted word."""
    return ngrams[[*range(order - 1), -1]]


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns of ``keys`` in ascending order and the sum of ``values`` for each."""
    sort_keys = _compute_sort_keys(keys)
    sort_order = np.arange(keys.shape[1])
    if np.any(sort_keys[1:] < sort_keys[:-1]):
        sort_order = np.argsort(sort_keys)
        sort_keys = sort_keys[sort_order]
        values = values.take(sort_order, axis=-1)
    starts = find_run_starts(sort_keys)
    return keys.take(sort_order[starts], axis=1), np.add.reduceat(
        values, starts, axis=-1
    )


def merge_blocks(batches: Iterable[pa.RecordBatch], max_buffered: int) -> np.ndarray:
    """Merge all blocks into one table, summing the last row and using the other rows as the key.

    An intermediate merge runs whenever more than ``max_buffered`` unmerged columns have accumulated.
    """
    tables, num_buffered = [], 0
    for block in (block.as_py() for batch in batches for block in batch["block"]):
        if num_buffered > max_buffered:
            table = np.hstack(tables)
            tables = [np.vstack(sum_by_key(table[:-1], table[-1]))]
            num_buffered = 0
        tables.append(unpack_block(block))
        num_buffered += tables[-1].shape[1]
    table = np.hstack(tables)
    return np.vstack(sum_by_key(table[:-1], table[-1]))


def find(table: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return each query column's index in ``table``, or -1. The table's columns must be distinct and ascending."""
    return find_key_positions(
        *np.split(_compute_sort_keys(np.hstack([table, queries])), [table.shape[1]])
    )


def pack_blocks(destinations: np.ndarray, table: np.ndarray) -> pa.RecordBatch:
    """Pack the table's columns into one ``block`` per destination (``home``), preserving their order."""
    sort_order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    starts = find_run_starts(destinations[sort_order])
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        pack(chunk, compressor)
        for chunk in np.hsplit(table.take(sort_order, axis=1), starts)[1:]
    ]
    return pa.record_batch(
        {
            "home": destinations[sort_order[starts]],
            "block": pa.array(blocks, pa.binary()),
        }
    )


def pack(
    table: np.ndarray, compressor: zstandard.ZstdCompressor | None = None
) -> bytes:
    """Compress a table of non-negative integers.

    Each byte plane of each row is compressed separately, since high-order bytes vary little.
    """
    widths = [
        max(1, math.ceil(int(row_max).bit_length() / 8))
        for row_max in table.max(axis=1)
    ]
    table_bytes = (
        np.ascontiguousarray(table, "<i8").view(np.uint8).reshape(len(table), -1, 8)
    )
    stream = (compressor or zstandard.ZstdCompressor(level=1)).compressobj(
        sum(widths) * table.shape[1]
    )
    chunks = [bytes([len(widths), *widths])]
    for row, width in zip(table_bytes, widths):
        for plane in row.T[:width]:
            chunks += [
                stream.compress(plane.copy()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, stream.flush()])


def unpack_block(block: bytes) -> np.ndarray:
    """Decompress a block produced by ``pack`` into the original table."""
    widths = block[1 : 1 + block[0]]
    planes = np.frombuffer(
        zstandard.decompress(block[1 + len(widths) :]), np.uint8
    ).reshape(sum(widths), -1)
    table_bytes = np.zeros((len(widths), planes.shape[1], 8), np.uint8)
    for plane, target in zip(
        planes,
        (target for row, width in zip(table_bytes, widths) for target in row.T[:width]),
    ):
        target[:] = plane
    return table_bytes.view("<i8")[:, :, 0]


def _compute_sort_keys(table: np.ndarray) -> np.ndarray:
    """Encode each column as an integer that preserves lexicographic order, dense-ranking prefixes to avoid overflow."""
    sort_keys = table[0]
    for row in table[1:]:
        base = int(row.max(initial=0)) + 1
        if (int(sort_keys.max(initial=0)) + 1) * base >= 2**63:
            sort_keys = np.unique(sort_keys, return_inverse=True)[1]
        sort_keys = sort_keys * base + row
    return sort_keys
