"""NumPy and Arrow idioms for runs, ranges and groups, as tasks use them."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where pieces of these sizes start when laid back to back, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each start, ``count`` consecutive numbers from it."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column."""
    heads = np.ones(len(columns[0]), bool)
    heads[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return heads


def find_runs(heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs that begin where ``heads`` is true."""
    starts = np.flatnonzero(heads)
    return starts, np.diff(starts, append=len(heads))


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Whether each of ``size`` places lies in a range. The ranges are sorted by both their starts and ends."""
    edges = np.column_stack([starts, ends]).ravel().astype(np.int64)
    lengths = np.diff(np.maximum.accumulate(edges), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each piece of ``values``, which is zero for an empty one."""
    filled = np.diff(offsets) > 0
    sums = np.zeros(len(filled), dtype)
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def restore_order(rows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Rows that were taken in ``order``, back in their first places."""
    places = np.empty_like(order)
    places[order] = np.arange(len(order))
    return rows.take(places, axis=0)


def factorize(values: np.ndarray) -> np.ndarray:
    """Numbers below ``len(values)`` that are equal exactly where the values are."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) * GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    return mixed


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges that each weigh less than ``limit`` without their last item."""
    starts, _ = find_runs(run_start_mask(counts_to_offsets(weights)[:-1] // limit))
    return pairwise([*starts.tolist(), len(weights)])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Cut batches that are sorted by ``keys`` anew so that no group is split; each comes with its groups' offsets."""
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        starts, _ = find_runs(run_start_mask(*(rows[key].to_numpy() for key in keys)))
        if len(starts) > 1:
            yield rows[: starts[-1]], starts
        pending = rows[starts[-1] :]
    if pending is not None:
        yield pending, np.array([0, len(pending)])
