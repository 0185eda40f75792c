"""Exact substring deduplication with suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. Suffixes that begin with equal windows are adjacent in a suffix
array, and all but the first occurrence are repeats. A suffix array of the whole corpus would shuffle many times the
corpus size, so suffixes are partitioned into blocks in a way that keeps equal windows together:

1. A window's *anchor* is its minimizer, the minimum hash of its fixed-width substrings, so equal windows have equal
   anchors. Consecutive windows with the same anchor form a *segment*. Only segment locations are shuffled to find
   the *candidates*: segments whose anchor occurs more than once. No other window can be a repeat.
2. Candidates are extracted from the texts. Segments are deduplicated before the shuffle, and a skewed anchor (one
   with too many distinct segments) is replaced by wider ones, so that no frequent passage overloads a task.
3. Blocks of segments are suffix-sorted bucket by bucket to find the first occurrence of each window.
4. All remaining candidate windows are repeats.

Hashes are only used for partitioning. Window equality is always checked by comparing bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, count, expr, lit, struct

from rowtide.llm.arrays import (
    counts_to_offsets,
    split_by_weight,
    concat_ranges,
    run_start_mask,
    find_runs,
    mix_hash64,
    rebatch_by_group,
)
from rowtide.llm.corpus import (
    Columns,
    map_batches,
    map_texts,
    deduplicate_by_key,
    iter_text_slices,
    select_texts,
)
from rowtide.llm.suffix_arrays import SuffixSorter, substrings
from rowtide.llm.texts import TextBatch
from rowtide.workspace import materialize

MIN_BYTES = 100
ANCHOR_BYTES = 2**21
_BLOCK_BYTES = 2**18
_SCAN_BYTES = 2**16
_SEGMENT_WINDOWS = 2**12
_SEGMENTS_SCHEMA = "anchor long, doc_id long, start int, text binary"


def compute_repeat_removal(
    documents: DataFrame, min_bytes: int = MIN_BYTES, anchor_bytes: int = ANCHOR_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, removed ``spans`` (see ``find_repeated_spans``) and ``kept`` bytes per document."""
    texts = select_texts(documents)
    with_spans = texts.join(
        _find_repeated_spans(texts, min_bytes, anchor_bytes), "doc_id", "left"
    )
    with_sizes = with_spans.selectExpr(
        "doc_id",
        "bigint(length(text)) AS n_bytes",
        "coalesce(spans, array()) AS spans",
        "text",
    )
    return with_sizes.withColumn(
        "kept", _concat_outside_spans(col("text"), b"".join, "binary")
    ).drop("text")


def strip_repeats(
    documents: DataFrame, min_bytes: int = MIN_BYTES, anchor_bytes: int = ANCHOR_BYTES
) -> DataFrame:
    """Remove repeated spans from ``text``, which may leave it empty, and preserve all other columns.

    A character that a span only partly covers is removed entirely, so the text stays valid UTF-8. Nulls are preserved.
    """
    documents = deduplicate_by_key(documents)
    rows = documents.select("doc_id", struct("*").alias("row"))
    with_spans = rows.join(
        find_repeated_spans(documents, min_bytes, anchor_bytes), "doc_id", "left"
    )

    def decode_and_join(parts: list[bytes]) -> str:
        return "".join(part.decode(errors="ignore") for part in parts)

    stripped = with_spans.withColumn(
        "cut",
        _concat_outside_spans(
            expr("binary(string(row.text))"), decode_and_join, "string"
        ),
    )
    return stripped.select(
        col("row").withField("text", col("cut")).alias("row")
    ).select("row.*")


def find_repeated_spans(
    documents: DataFrame, min_bytes: int = MIN_BYTES, anchor_bytes: int = ANCHOR_BYTES
) -> DataFrame:
    """Return ``spans``, the maximal byte ranges (start, end) covered by repeats, for each document that has any.

    A repeat is a substring of ``min_bytes`` UTF-8 bytes that also starts earlier, in the same document or one with a
    smaller id. Occurrences may overlap but never cross document boundaries. Null and shorter texts have no repeats.
    ``anchor_bytes`` limits how much text must be sorted together and does not affect the result.
    """
    return _find_repeated_spans(select_texts(documents), min_bytes, anchor_bytes)


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    width, *fallback_widths = sorted(
        {max(min_bytes * percent // 100, 1) for percent in (32, 80, 100)}
    )
    candidates = materialize(_find_candidate_segments(texts, min_bytes, width))
    segments = map_texts(
        texts.join(candidates, "doc_id"),
        partial(_extract_candidate_segments, min_bytes),
        _SEGMENTS_SCHEMA,
    )
    blocks = _split_skewed_anchors(
        segments, min_bytes, fallback_widths, anchor_bytes
    ).repartition("anchor")
    first_occurrences = map_batches(
        blocks.sortWithinPartitions("anchor"),
        partial(_find_first_occurrences, min_bytes),
        "doc_id long, start int, end int",
    )
    originals = first_occurrences.groupBy("doc_id").agg(
        expr("flatten(collect_list(array(start, end))) AS originals")
    )
    boundaries = candidates.join(originals, "doc_id", "left").selectExpr(
        "doc_id",
        "concat(segments.start, transform(segments, s -> s.start + s.windows), coalesce(originals, array())) AS edges",
    )
    schema = "doc_id long, spans array<struct<start: int, end: int>>"
    return materialize(
        map_batches(boundaries, partial(_edges_to_spans, min_bytes), schema)
    )


def _concat_outside_spans(
    text: Column, concat: Callable[[list[bytes]], bytes | str], result_type: str
) -> Column:
    """Apply ``concat`` to the parts of the binary ``text`` that are not covered by the ``spans`` column."""

    def remove_spans(
        data: bytes | None, spans: list[dict] | None
    ) -> bytes | str | None:
        boundaries = [
            0,
            *(boundary for span in spans or [] for boundary in span.values()),
            None,
        ]
        return (
            None
            if data is None
            else concat([data[start:end] for start, end in batched(boundaries, 2)])
        )

    def remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_spans, texts.to_pylist(), spans.to_pylist()), result_type
        )

    return arrow_udf(remove_spans_batch, result_type)(text, "spans")


def _find_candidate_segments(texts: DataFrame, min_bytes: int, width: int) -> DataFrame:
    """Return each document's ``segments`` whose anchor occurs more than once in the corpus.

    Only one segment per anchor and batch needs to be counted. The rest are already known to be candidates and are
    salted to avoid skew. Texts are sorted so that a retried task picks the same segment.
    """

    def locate_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in filter(len, batches):
            parts = [
                _build_segments(part, min_bytes, width)
                for part in _iter_scan_slices(batch, min_bytes)
            ]
            segments = {
                name: np.concatenate([part[name] for part in parts])
                for name in parts[0]
            }
            order = np.argsort(segments["anchor"])
            is_run_start = run_start_mask(segments["anchor"][order])
            segments["recurs"][
                order[~(is_run_start & np.roll(is_run_start, -1))]
            ] = True
            segments["salt"] = np.zeros(len(order), np.int64)
            segments["salt"][order[~is_run_start]] = segments["doc_id"][
                order[~is_run_start]
            ]
            yield segments

    schema = (
        "anchor long, salt long, doc_id long, start int, windows int, recurs boolean"
    )
    is_shared = count("*").over(Window.partitionBy("anchor", "salt")) > 1
    locations = map_batches(
        texts.sortWithinPartitions("doc_id").withColumn("start", lit(0)),
        locate_segments,
        schema,
    )
    candidates = locations.withColumn("shared", is_shared).where("recurs OR shared")
    return candidates.groupBy("doc_id").agg(
        collect_list(struct("anchor", "start", "windows")).alias("segments")
    )


def _iter_scan_slices(batch: pa.RecordBatch, min_bytes: int) -> Iterator[TextBatch]:
    """Yield batch slices. Hashing needs many times a text's size in memory, so long texts are split with overlap."""
    for texts in iter_text_slices([batch], _SCAN_BYTES):
        if len(texts.data) <= _BLOCK_BYTES:
            yield texts
            continue
        for doc_id, text in zip(texts.ids, texts):
            for start in range(0, len(text), _BLOCK_BYTES):
                chunk = text[start : start + _BLOCK_BYTES + min_bytes - 1]
                yield TextBatch(
                    pa.record_batch(
                        {"doc_id": [doc_id], "text": [chunk], "start": [start]}
                    )
                )


def _split_skewed_anchors(
    segments: DataFrame, min_bytes: int, widths: list[int], anchor_bytes: int
) -> DataFrame:
    """Keep each segment's first occurrence and re-anchor those with skewed anchors on progressively wider substrings.

    The last width is the whole window, which leaves one segment per anchor.
    """
    balanced_parts = []
    segments = _deduplicate_segments(segments)
    for width in widths:
        sizes = segments.groupBy("anchor").agg(F.sum("size").alias("size"))
        skewed_anchors = materialize(
            sizes.where(col("size") > anchor_bytes).select("anchor")
        )
        if skewed_anchors.isEmpty():
            break
        balanced_parts.append(segments.join(skewed_anchors, "anchor", "left_anti"))
        to_split = segments.join(skewed_anchors, "anchor", "left_semi")
        segments = _deduplicate_segments(
            map_texts(
                to_split, partial(_split_segments, min_bytes, width), _SEGMENTS_SCHEMA
            )
        )
    return reduce(DataFrame.unionByName, balanced_parts, segments).drop("size")


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    deduplicated = segments.groupBy("anchor", "text").agg(
        F.min(struct("doc_id", "start")).alias("earliest")
    )
    return materialize(
        deduplicated.select(
            "anchor", "earliest.*", "text", F.length("text").alias("size")
        )
    )


def _build_segments(
    texts: TextBatch, min_bytes: int, width: int
) -> dict[str, np.ndarray]:
    """Segment texts that begin at document offset ``start``. ``recurs`` flags an anchor repeated within its segment."""
    max_anchor_offset = min_bytes - width
    hashes = _hash_substrings(
        np.concatenate([texts.data, np.zeros(min_bytes, np.uint8)]), width
    )
    anchors = _widen_by_doubling(hashes, 1, max_anchor_offset + 1, np.minimum)
    window_counts = np.maximum(texts.lengths - min_bytes + 1, 0)
    is_run_start = run_start_mask(anchors)
    is_run_start[texts.offsets] = is_run_start[texts.offsets[:-1] + window_counts] = (
        True
    )
    starts, lengths = find_runs(is_run_start)
    for start, length in zip(
        starts[lengths > _SEGMENT_WINDOWS], lengths[lengths > _SEGMENT_WINDOWS]
    ):
        is_run_start[start : start + length : _SEGMENT_WINDOWS] = True
    starts, lengths = find_runs(is_run_start[:-1])
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    in_bounds = starts - texts.offsets[rows] < window_counts[rows]
    starts = starts[in_bounds]
    lengths = lengths[in_bounds]
    rows = rows[in_bounds]
    # The anchor occurs either at the start of one of the segment's windows or later within its last window.
    anchor_starts = np.flatnonzero(hashes[: len(anchors)] == anchors)
    occurrences = np.searchsorted(anchor_starts, starts + lengths) - np.searchsorted(
        anchor_starts, starts
    )
    tail_hashes = np.lib.stride_tricks.sliding_window_view(hashes, max_anchor_offset)[
        starts + lengths
    ]
    occurrences += np.count_nonzero(tail_hashes == anchors[starts, None], axis=1)
    return {
        "offset": starts,
        "anchor": anchors[starts],
        "doc_id": texts.ids[rows],
        "start": texts.rows["start"].to_numpy()[rows] + starts - texts.offsets[rows],
        "windows": lengths,
        "recurs": occurrences > 1,
    }


def _extract_candidate_segments(min_bytes: int, texts: TextBatch) -> Columns:
    segment_lists = texts.rows["segments"]
    rows = np.repeat(np.arange(len(texts)), segment_lists.value_lengths().to_numpy())
    segments = {
        name: segment_lists.flatten().field(name).to_numpy()
        for name in ("anchor", "start", "windows")
    }
    segments |= {
        "doc_id": texts.ids[rows],
        "offset": texts.offsets[rows] + segments["start"],
    }
    return _with_text(segments, texts, min_bytes)


def _split_segments(min_bytes: int, width: int, segments: TextBatch) -> Columns:
    return _with_text(_build_segments(segments, min_bytes, width), segments, min_bytes)


def _with_text(
    segments: dict[str, np.ndarray], source: TextBatch, min_bytes: int
) -> Columns:
    """Add a ``text`` column with each segment's bytes, read from its ``offset`` in ``source.data``."""
    data = source.data.tobytes()
    ends = segments["offset"] + segments["windows"] + min_bytes - 1
    return {
        **segments,
        "text": [
            data[start:end]
            for start, end in zip(segments["offset"].tolist(), ends.tolist())
        ],
    }


def _hash_substrings(data: np.ndarray, width: int) -> np.ndarray:
    word_size = 8 if width >= 8 else 1
    words = np.ndarray(
        len(data) - word_size + 1, f"<u{word_size}", data, strides=(1,)
    ).astype(np.uint64)
    combined = _widen_by_doubling(
        mix_hash64(words),
        word_size,
        width,
        lambda left, right: mix_hash64(left) + right,
    )
    return mix_hash64(combined).view(np.int64)


def _widen_by_doubling(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Widen sliding-window aggregates from ``width`` to ``target_width``, at most doubling the width per step."""
    while step := min(width, target_width - width):
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _find_first_occurrences(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the ranges of start offsets whose windows are first occurrences."""
    for rows, offsets in rebatch_by_group(batches, "anchor"):
        for first, last in split_by_weight(
            np.diff(TextBatch(rows).offsets[offsets]), _BLOCK_BYTES
        ):
            block = rows[offsets[first] : offsets[last]].sort_by(
                [("doc_id", "ascending"), ("start", "ascending")]
            )
            yield _find_first_in_block(TextBatch(block), min_bytes)


def _find_first_in_block(block: TextBatch, min_bytes: int) -> Columns:
    """Find each window's first occurrence, which has the lowest position because segments are in corpus order."""
    windows = substrings(block.data, min_bytes)
    is_first = np.zeros(len(block.data), bool)
    carry = np.zeros(0, np.int64)
    for bucket in SuffixSorter(block.data).sorted_buckets(
        concat_ranges(block.offsets[:-1], block.lengths - min_bytes + 1)
    ):
        suffixes = np.concatenate([carry, bucket])
        first_positions = np.minimum.reduceat(
            suffixes, np.flatnonzero(run_start_mask(windows[suffixes]))
        )
        is_first[first_positions[:-1]], carry = True, first_positions[-1:]
    is_first[carry] = True
    is_run_start = run_start_mask(is_first)
    is_run_start[block.offsets[:-1]] = True
    starts, lengths = find_runs(is_run_start)
    starts, lengths = starts[is_first[starts]], lengths[is_first[starts]]
    rows = np.searchsorted(block.offsets, starts, "right") - 1
    starts += block.rows["start"].to_numpy()[rows] - block.offsets[rows]
    return {"doc_id": block.ids[rows], "start": starts, "end": starts + lengths}


def _edges_to_spans(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Build spans from candidate and first-occurrence boundaries: a window after an odd number of them is a repeat."""
    for batch in filter(len, batches):
        rows = np.repeat(
            np.arange(len(batch)), batch["edges"].value_lengths().to_numpy()
        )
        starts, ends = (
            np.sort(rows << 32 | batch["edges"].flatten().to_numpy()).reshape(-1, 2).T
        )
        starts, ends = starts[starts < ends], ends[starts < ends] + min_bytes - 1
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = starts[1:] > ends[:-1]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        rows, counts = np.unique(starts >> 32, return_counts=True)
        spans = pa.StructArray.from_arrays(
            [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
        )
        yield {
            "doc_id": batch["doc_id"].take(rows),
            "spans": pa.ListArray.from_arrays(counts_to_offsets(counts), spans),
        }
