"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

A difference cover is a set of residues such that any two positions can be shifted into it by a common offset
smaller than the period. The suffixes at those residues (the sample) are ranked once. Any two suffixes that share
their first period can then be compared using two sample ranks, regardless of the length of their common prefix.
Buckets can therefore be sorted one at a time, with only the text, the sample ranks and one bucket's sort keys in
memory.
"""

from collections.abc import Iterator

import numpy as np

from rowtide.llm.arrays import concat_ranges, run_start_mask, find_runs, mix_hash64

PERIOD = 32
# A minimum difference cover modulo 32: every residue is the difference of two of these.
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)
BUCKET_SUFFIXES = 2**15

_IN_COVER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_STEPS_TO_COVER = (_IN_COVER[:, None, :] & _IN_COVER[None, :, :]).argmax(axis=2)


def substrings(data: np.ndarray, width: int) -> np.ndarray:
    """Return a sliding-window view of ``data`` as sortable byte strings of length ``width``."""
    return np.ndarray(len(data) - width + 1, f"S{width}", data, strides=(1,))


class SuffixSorter:
    """Sorts suffixes of ``data`` in lexicographic byte order."""

    def __init__(self, data: np.ndarray):
        self.size = len(data)
        self.periods = substrings(
            np.concatenate([data, np.zeros(PERIOD, np.uint8)]), PERIOD
        )
        self.ranks = self._sample_ranks()

    def sorted_buckets(
        self, suffixes: np.ndarray, max_bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the distinct positions ``suffixes`` in consecutive buckets of bounded size."""
        stack = [suffixes]
        while stack:
            bucket = stack.pop()
            if len(bucket) > max(max_bucket_size, 2):
                sample = self._sorted(bucket[:: max(len(bucket) // 63, 1)])
                is_before = self._precede(bucket, sample[len(sample) // 2])
                stack += [bucket[~is_before], bucket[is_before]]
            elif len(bucket):
                yield self._sorted(bucket)

    def _sample_ranks(self) -> np.ndarray:
        """Rank the sample suffixes by prefix doubling. Past the end of the text, ranks decrease with position."""
        ranks = -np.arange(self.size + PERIOD, dtype=np.int32)
        sample = np.add.outer(np.arange(0, self.size, PERIOD), DIFFERENCE_COVER).ravel()
        tied, is_run_start = self._by_first_period(sample[sample < self.size])
        indices = np.arange(len(tied))
        prefix_length = PERIOD
        while len(tied):
            starts, lengths = find_runs(is_run_start)
            ranks[tied] = np.repeat(indices[starts], lengths)
            is_tied = np.repeat(lengths > 1, lengths)
            tied, indices = tied[is_tied], indices[is_tied]
            shifted = tied + prefix_length
            keys = (ranks[tied].astype(np.int64) << 32) + np.where(
                shifted < self.size, ranks[shifted % len(ranks)], -shifted
            )
            order = np.argsort(keys, kind="stable")
            tied = tied[order]
            is_run_start = run_start_mask(keys[order])
            prefix_length = 2 * prefix_length
        return ranks

    def _by_first_period(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes sorted by their first ``PERIOD`` bytes, and a mask of where each run of ties starts."""
        keys = self.periods[suffixes]
        order = np.argsort(keys, kind="stable")
        return suffixes[order], run_start_mask(keys[order])

    def _sorted(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort one bucket, breaking ties with a quicksort on the sample ranks, vectorized across all runs."""
        suffixes, is_run_start = self._by_first_period(suffixes)
        starts, lengths = find_runs(is_run_start)
        while (has_ties := lengths > 1).any():
            starts = starts[has_ties]
            lengths = lengths[has_ties]
            indices = concat_ranges(starts, lengths)
            run_ids = np.repeat(np.arange(len(starts)), lengths)
            pivots = suffixes[
                starts + mix_hash64(starts + lengths).astype(np.int64) % lengths
            ][run_ids]
            tied = suffixes[indices]
            signs = np.sign(self._rank_difference(tied, pivots))
            suffixes[indices] = tied[np.argsort(3 * run_ids + signs, kind="stable")]
            n_less = np.bincount(run_ids[signs < 0], minlength=len(starts))
            starts = np.concatenate([starts, starts + n_less + 1])
            lengths = np.concatenate([n_less, lengths - n_less - 1])
        return suffixes

    def _precede(self, suffixes: np.ndarray, splitter: int) -> np.ndarray:
        """Return a mask of the suffixes that sort before the suffix at ``splitter``."""
        masks = []
        for chunk in np.split(
            suffixes, range(BUCKET_SUFFIXES, len(suffixes), BUCKET_SUFFIXES)
        ):
            keys = self.periods[chunk]
            splitter_key = self.periods[splitter : splitter + 1]
            is_before = keys < splitter_key
            is_tied = keys == splitter_key
            is_before[is_tied] = self._rank_difference(chunk[is_tied], splitter) < 0
            masks.append(is_before)
        return np.concatenate(masks)

    def _rank_difference(self, left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
        """Compare suffixes that share their first period. The result is negative where ``left`` sorts first."""
        shifts = _STEPS_TO_COVER[left % PERIOD, right % PERIOD]
        return self.ranks[left + shifts].astype(np.int64) - self.ranks[right + shifts]
