"""Sequence packing: combine documents into fixed-length training sequences, in ``doc_id`` order.

Choosing where to split the token stream is a shortest-path problem. A sequence costs its padding plus a penalty for
its end position. The best start for each end is a sliding-window minimum, maintained with a monotonic queue. The
corpus is range-partitioned by ``doc_id`` into shards of roughly equal text size, which are packed independently.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import counts_to_offsets, concat_ranges
from rowtide.llm.corpus import Columns, map_batches, iter_text_slices, select_texts
from rowtide.llm.vocabularies import Tokenizer
from rowtide.workspace import materialize, scratch_scope

SHARD_BYTES = 2**22
MAX_SHARDS = 2**17
_SAMPLES_PER_SHARD = 16
_SHARDS_PER_TASK = 4
# Bytes of text to encode at once. Larger slices have a higher share of repeated words.
_MAX_CHUNK_TOKENS = 12 * 2**20
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, padding long, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Sequences hold at most ``length`` tokens, and ``separator`` is appended to every document.

    Penalties are measured in padding tokens. Ending a sequence at a document boundary is free, and ending it at a
    sentence boundary costs ``split_penalty``. Mid-sentence splits are allowed every ``stride`` tokens and cost
    ``truncation_penalty``.
    """

    length: int = 1024
    separator: int = 0
    split_penalty: int = 4
    truncation_penalty: int = 24
    stride: int = 16

    def __post_init__(self):
        if not 0 < self.stride <= self.length:
            raise ValueError("the stride must be positive and fit in a sequence")


def pack(
    documents: DataFrame,
    tokenizer: Tokenizer,
    layout: PackingConfig = PackingConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. Every token is in exactly one piece.

    A piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, as little-endian 32-bit
    ``ids``. It is placed at ``offset`` in sequence ``sequence_id``. Sequence ids increase with ``doc_id`` but are
    not consecutive. ``padding`` is the sequence's unused capacity, or zero if its length is a power of two. A null
    or empty text produces only the separator. The result is independent of input partitioning.
    """
    texts = select_texts(documents)
    shard_starts = _compute_shard_starts(texts, shard_bytes)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            shards = np.searchsorted(shard_starts, batch["doc_id"].to_numpy(), "right")
            yield {"shard": shards, "doc_id": batch["doc_id"], "text": batch["text"]}

    sharded_df = map_batches(
        texts, assign_shards, "shard int, doc_id long, text binary"
    )
    num_shards = len(shard_starts) + 1
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(min(num_shards, parallelism), num_shards // _SHARDS_PER_TASK)
    sorted_df = sharded_df.repartitionById(
        num_partitions, "shard"
    ).sortWithinPartitions("shard", "doc_id")
    pack_partition = partial(
        _pack_shards,
        tokenizer,
        _SentenceBoundaryDetector(tokenizer.spellings()),
        layout,
        shard_bytes,
    )
    return map_batches(sorted_df, pack_partition, _PIECES_SCHEMA)


def find_optimal_splits(
    positions: list[int], penalties: list[int], max_length: int
) -> list[int]:
    """Select the minimum-cost splits from sorted ``positions``, including both ends, at most ``max_length`` apart.

    Cumulative padding is ``max_length`` per sequence minus the current position. Dropping the position term makes
    the step cost the same from every start, so the queue only needs to track the cheapest start within range.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0] + max_length, 0)])
    for index in range(1, len(positions)):
        pos = positions[index]
        while queue[0][1] < pos:
            queue.popleft()
        cost, _, predecessors[index] = queue[0]
        cost += max_length + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, pos + max_length, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


@scratch_scope()
def _compute_shard_starts(texts: DataFrame, shard_bytes: int) -> np.ndarray:
    """Compute ``doc_id`` shard boundaries from a size-weighted sample. Shards grow to stay within ``MAX_SHARDS``."""
    sizes_df = materialize(texts.selectExpr("doc_id", "length(text) + 1 AS size"))
    total_bytes = sizes_df.agg(F.sum("size")).first()[0] or 0
    sample_interval = (
        max(shard_bytes, total_bytes // MAX_SHARDS) // _SAMPLES_PER_SHARD + 1
    )
    sample = (
        sizes_df.where(f"pmod(xxhash64(doc_id), {sample_interval}) < size")
        .select("doc_id")
        .toArrow()
    )
    return np.sort(sample["doc_id"].to_numpy())[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]


class _SentenceBoundaryDetector:
    """Detects sentence boundaries: line ends, or terminal punctuation followed by whitespace."""

    def __init__(self, token_bytes: list[bytes]):
        self.breaks = np.array(
            [token.endswith((b"\n", "。".encode())) for token in token_bytes]
        )
        self.closes = np.array(
            [
                token.rstrip(b"\"')]").endswith((b".", b"!", b"?"))
                for token in token_bytes
            ]
        )
        self.opens = np.array([token[:1].isspace() for token in token_bytes])

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(
            (self.breaks | self.closes).take(ids[:-1], mode="clip")
        )
        return (
            candidates[
                self.breaks.take(ids[candidates], mode="clip")
                | self.opens.take(ids[candidates + 1], mode="clip")
            ]
            + 1
        )


def _pack_shards(
    tokenizer: Tokenizer,
    sentence_ends: _SentenceBoundaryDetector,
    layout: PackingConfig,
    limit: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    next_sequence_id = 0
    for shard, doc_ids, encoded_docs in _iter_shard_chunks(batches, tokenizer, limit):
        ids = np.insert(
            np.concatenate(encoded_docs),
            np.cumsum([len(doc) for doc in encoded_docs]),
            layout.separator,
        )
        doc_offsets = counts_to_offsets([len(doc) + 1 for doc in encoded_docs])
        splits = np.array(
            find_optimal_splits(
                *_find_split_candidates(doc_offsets, sentence_ends(ids), layout),
                layout.length,
            )
        )
        next_sequence_id = max(next_sequence_id, shard << 32)
        yield _pieces(
            np.array(doc_ids), ids, doc_offsets, splits, next_sequence_id, layout.length
        )
        next_sequence_id += len(splits) - 1


def _iter_shard_chunks(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, limit: int
) -> Iterator[tuple[int, list[int], list[np.ndarray]]]:
    """Yield each shard's tokenized documents in chunks, starting a new chunk once ``limit`` tokens are reached."""
    current_shard = None
    doc_ids = []
    encoded_docs = []
    num_tokens = 0
    for texts in iter_text_slices(batches, _MAX_CHUNK_TOKENS):
        for shard, doc_id, ids in zip(
            texts.rows["shard"].to_pylist(),
            texts.ids.tolist(),
            tokenizer.encode_all(texts),
        ):
            if doc_ids and (shard != current_shard or num_tokens >= limit):
                yield current_shard, doc_ids, encoded_docs
                doc_ids, encoded_docs, num_tokens = [], [], 0
            doc_ids.append(doc_id)
            encoded_docs.append(ids)
            current_shard = shard
            num_tokens = num_tokens + len(ids) + 1
    if doc_ids:
        yield current_shard, doc_ids, encoded_docs


def _find_split_candidates(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, layout: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the positions where a sequence may end, and their penalties."""
    penalties = np.full(doc_offsets[-1] + 1, -1, np.int32)
    penalties[sentence_ends], penalties[doc_offsets] = layout.split_penalty, 0
    boundaries = np.flatnonzero(penalties >= 0)
    stride_counts = (np.diff(boundaries) - 1) // layout.stride
    penalties[
        np.repeat(boundaries[:-1], stride_counts)
        + layout.stride * concat_ranges(1, stride_counts)
    ] = layout.truncation_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


def _pieces(
    doc_ids: np.ndarray,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    splits: np.ndarray,
    first_sequence_id: int,
    max_length: int,
) -> Columns:
    piece_offsets = np.union1d(doc_offsets, splits)
    seq_lengths = np.diff(splits)
    doc_indices, seq_indices = (
        np.searchsorted(offsets, piece_offsets[:-1], "right") - 1
        for offsets in (doc_offsets, splits)
    )
    buffers = [
        None,
        pa.py_buffer((4 * piece_offsets).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return {
        "doc_id": doc_ids[doc_indices],
        "start": piece_offsets[:-1] - doc_offsets[doc_indices],
        "length": np.diff(piece_offsets),
        "doc_tokens": np.diff(doc_offsets)[doc_indices],
        "sequence_id": first_sequence_id + seq_indices,
        "offset": piece_offsets[:-1] - splits[seq_indices],
        "padding": np.where(
            seq_lengths & (seq_lengths - 1), max_length - seq_lengths, 0
        )[seq_indices],
        "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
    }
