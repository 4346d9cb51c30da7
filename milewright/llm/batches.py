"""Helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_bytes(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Cut an array into even runs of whole texts that hold about ``slice_bytes``, or else one longer text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    total = int(ends.max(initial=0))
    _, starts = np.unique(
        ends * max(1, round(total / slice_bytes)) // (total + 1), return_index=True
    )
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])


def find_run_starts(sorted_keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    begins = np.ones(len(sorted_keys), bool)
    begins[1:] = sorted_keys[1:] != sorted_keys[:-1]
    return np.flatnonzero(begins)


def find_key_positions(sorted_keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The position of each wanted key among distinct sorted keys, or -1."""
    if not len(sorted_keys):
        return np.full(len(wanted), -1)
    # Searching in ascending order stays within the processor's cache, which more than pays for the sort.
    order = np.argsort(wanted)
    found = np.empty(len(wanted), np.int64)
    found[order] = np.searchsorted(sorted_keys, wanted[order]).clip(
        max=len(sorted_keys) - 1
    )
    return np.where(sorted_keys[found] == wanted, found, -1)
