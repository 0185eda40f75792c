"""Near-duplicate detection by SimHash, with a byte-position inverted index and count filtering.

Fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. The index has a posting list
for each (position, byte); a pair is verified only if it co-occurs in that many lists.

In a single index, each posting list would hold 1/256 of the corpus, so the index is sharded. A shard holds the
fingerprints that match at a few *anchor* positions and indexes the positions after them. All of a pair's matches are
counted in the shard anchored at its first matching positions, so no pair is missed. Fingerprints are deduplicated,
large shards are split into tiles of bounded size, and each task returns only a spanning forest of the edges it finds.

Many near duplicates of one text create a few *hot shards*, whose tile count would grow quadratically with their size.
A hot shard first gets trial passes over a linear number of its tiles. Its largest component so far is its *core*.
Edges within a core are redundant, so the final pass only needs tiles that contain a non-core (*loose*) row.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit

from rowtide.functions.sql import Sql
from rowtide.llm.arrays import (
    split_by_weight,
    concat_ranges,
    run_start_mask,
    find_runs,
    rebatch_by_group,
)
from rowtide.llm.corpus import (
    Columns,
    map_batches,
    map_texts,
    select_texts,
    exclude_documents,
)
from rowtide.llm.texts import TextBatch
from rowtide.operators.graphs import with_connected_components
from rowtide.operators.lookups import Lookup
from rowtide.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 384
# Up to this many hot-shard tiles, processing them all is faster than pruning them with a trial pass.
TRIAL_TILES = 2**12
_SEED = 42
_BYTES = 8
_SHARD_ROWS = 64
_PAIR_BATCH_SIZE = 2**19
_SHARD_KEY = ["mask", "shard"]
_SHARD_SUMMARY_BYTES = 64
_IS_HOT_SHARD = "loose_chunks > 8"


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (its cluster's smallest id).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Shingles are built from
    words split on ASCII whitespace, with A-Z lowercased; a text with too few words is a single shingle. Null and
    blank texts have a fingerprint of zero, so they are duplicates of each other.
    """

    def compute_fingerprints(texts: TextBatch) -> Columns:
        return {"fingerprint": [fingerprint(text, shingle_words) for text in texts]}

    fingerprints = materialize(
        map_texts(
            select_texts(documents),
            compute_fingerprints,
            "doc_id long, fingerprint long",
        )
    )
    return cluster_fingerprints(fingerprints, max_distance, tile_rows)


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` cluster, preserving all columns."""
    return exclude_documents(
        documents,
        find_near_duplicates(documents, **options).where("doc_id != component_id"),
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Add ``component_id`` to (``doc_id``, ``fingerprint``) rows. Tiling and trial passes do not affect the result."""
    if not 0 <= max_distance < _BYTES:
        raise ValueError(
            "only fingerprints within 7 bits of each other are sure to share a byte"
        )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("n")
        )
    )
    edges = _build_edges(nodes, max_distance, tile_rows)
    endpoints = edges.selectExpr("explode(array(a, b)) AS node")
    duplicate_nodes = nodes.join(
        endpoints.union(nodes.where("n > 1").select("node")).distinct(), "node"
    )
    members = materialize(with_connected_components(duplicate_nodes, edges))
    component_ids = members.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    clusters = materialize(
        members.join(component_ids, "component").select("fingerprint", "component_id")
    )
    return fingerprints.join(clusters, "fingerprint", "left").selectExpr(
        "doc_id", "fingerprint", "coalesce(component_id, doc_id) AS component_id"
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes."""
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
    starts = [0, *(space_offsets + 1).tolist()]
    ends = [*space_offsets[shingle_words - 1 :].tolist(), len(normalized)]
    shingles = (normalized[start:end] for start, end in zip(starts, ends))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(ends)
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _build_edges(nodes: DataFrame, max_distance: int, tile_rows: int) -> DataFrame:
    """Materialize edges (a, b) spanning each cluster. Trial passes repeat while they halve the hot-shard tile count."""

    def add_edges(edges: DataFrame | None, tiles: DataFrame) -> DataFrame:
        new_edges = map_batches(
            tiles, partial(_build_tile_forests, max_distance), "a long, b long"
        )
        return materialize(
            (new_edges if edges is None else new_edges.union(edges)).distinct()
        )

    chunked, num_hot_tiles = _assign_chunks(
        _explode_to_shards(nodes, max_distance), tile_rows
    )
    edges, prev_hot_tiles = None, math.inf
    while TRIAL_TILES < num_hot_tiles <= prev_hot_tiles / 2:
        edges, prev_hot_tiles = (
            add_edges(edges, _build_tiles(chunked, on_trial=_IS_HOT_SHARD)),
            num_hot_tiles,
        )
        chunked, num_hot_tiles = _assign_chunks(
            _flag_largest_components(chunked.where(_IS_HOT_SHARD), edges), tile_rows
        )
    return add_edges(edges, _build_tiles(chunked))


def _explode_to_shards(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint into one row per shard it belongs to, with ``in_core`` set to false."""
    target_anchors = math.ceil(math.log(max(nodes.count() / _SHARD_ROWS, 1), 256))
    num_anchors = min(target_anchors, _BYTES - max_distance - 1)
    masks = [
        sum(0xFF << 8 * pos for pos in positions)
        for positions in combinations(range(max_distance + num_anchors), num_anchors)
    ]
    entries = nodes.select(
        "node", "fingerprint", explode(lit(masks).cast("array<long>")).alias("mask")
    )
    return entries.selectExpr("*", "fingerprint & mask AS shard", "false AS in_core")


def _assign_chunks(entries: DataFrame, tile_rows: int) -> tuple[DataFrame, int]:
    """Hash entries into chunks of about ``tile_rows`` rows, non-core first, and estimate the hot-shard tile count.

    Shards with only core rows are already fully connected and are dropped.
    """
    chunk_counts = entries.groupBy(_SHARD_KEY).agg(
        expr(f"ceil(count_if(NOT in_core) / {tile_rows}) AS loose_chunks"),
        expr(f"ceil(count_if(in_core) / {tile_rows}) AS core_chunks"),
    )
    split_shards = materialize(
        chunk_counts.where("loose_chunks > 1 OR core_chunks > 0")
    )
    num_shards, num_hot_tiles = split_shards.selectExpr(
        "count(*)",
        f"coalesce(sum(loose_chunks * (loose_chunks DIV 2 + core_chunks)) FILTER (WHERE {_IS_HOT_SHARD}), 0)",
    ).first()
    with_counts = Lookup(
        split_shards, _SHARD_KEY, _SHARD_SUMMARY_BYTES * num_shards, spread_by="node"
    ).join(entries, "left")
    hash_expr = "xxhash64(fingerprint, mask, loose_chunks)"
    chunk = expr(
        f"if(in_core, loose_chunks + pmod({hash_expr}, core_chunks), pmod({hash_expr}, loose_chunks))"
    )
    pending = with_counts.fillna({"loose_chunks": 1, "core_chunks": 0}).where(
        "loose_chunks > 0"
    )
    return pending.withColumn("chunk", chunk), num_hot_tiles


def _build_tiles(chunked: DataFrame, on_trial: Sql = "false") -> DataFrame:
    """Partition and sort entries by tile. A tile pairs a non-core chunk with any chunk of its shard, including itself.

    In shards matching the ``on_trial`` predicate, each chunk is paired with only one non-core chunk.
    """
    last_chunk = "loose_chunks + core_chunks - 1"
    paired_chunks = f"""CASE
        WHEN NOT ({on_trial}) THEN sequence(0, if(in_core, loose_chunks - 1, {last_chunk}))
        WHEN in_core THEN array(chunk % loose_chunks)
        ELSE sequence(chunk, {last_chunk}, loose_chunks) END"""
    tiled = chunked.selectExpr("*", f"explode({paired_chunks}) AS other").selectExpr(
        *_SHARD_KEY,
        "greatest(chunk, other) * loose_chunks + least(chunk, other) AS tile",
        "node",
        "fingerprint",
    )
    return tiled.repartition(*_SHARD_KEY, "tile").sortWithinPartitions(
        *_SHARD_KEY, "tile"
    )


def _flag_largest_components(hot_entries: DataFrame, edges: DataFrame) -> DataFrame:
    """Set ``in_core`` on the entries in each hot shard's largest connected component, given ``edges``."""
    hot_entries = materialize(hot_entries.select(*_SHARD_KEY, "node", "fingerprint"))
    nodes = materialize(hot_entries.select("node").distinct())
    components = with_connected_components(
        nodes, edges.join(nodes.toDF("a"), "a", "left_semi")
    )
    members = materialize(hot_entries.join(components, "node"))
    sizes = members.groupBy(*_SHARD_KEY, "component").count()
    cores = materialize(
        sizes.groupBy(_SHARD_KEY).agg(
            expr("max(struct(count, component)).component AS core")
        )
    )
    with_core = Lookup(cores, _SHARD_KEY, spread_by="node").join(members)
    return with_core.selectExpr(*hot_entries.columns, "component = core AS in_core")


def _build_tile_forests(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for rows, offsets in rebatch_by_group(batches, "mask", "shard", "tile"):
        masks, nodes, fingerprints = (
            rows[name].to_numpy() for name in ("mask", "node", "fingerprint")
        )
        sizes = np.diff(offsets)
        for first, last in split_by_weight(sizes**2, _PAIR_BATCH_SIZE):
            part = slice(offsets[first], offsets[last])
            tiles = np.repeat(np.arange(last - first), sizes[first:last])
            left, right = _find_candidate_pairs(
                tiles, masks[part], fingerprints[part], _BYTES - max_distance
            )
            is_match = (
                np.bitwise_count(
                    (fingerprints[part][left] ^ fingerprints[part][right]).view(
                        np.uint64
                    )
                )
                <= max_distance
            )
            yield _build_spanning_forest(nodes[part], left[is_match], right[is_match])


def _find_candidate_pairs(
    tiles: np.ndarray, masks: np.ndarray, fingerprints: np.ndarray, min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return same-tile row pairs that match in at least ``min_matches`` bytes (anchors plus shared posting lists)."""
    cooccurrences = []
    for position in range(_BYTES):
        indexed_rows = np.flatnonzero(masks >> 8 * position == 0)
        keys = (
            tiles[indexed_rows] << 8 | fingerprints[indexed_rows] >> 8 * position & 0xFF
        )
        order = np.argsort(keys, kind="stable")
        postings = indexed_rows[order]
        starts, lengths = find_runs(run_start_mask(keys[order]))
        next_indices = np.arange(1, len(postings) + 1)
        pair_counts = np.repeat(starts + lengths, lengths) - next_indices
        cooccurrences.append(
            np.repeat(postings, pair_counts) << 32
            | postings[concat_ranges(next_indices, pair_counts)]
        )
    pairs, match_counts = np.unique(np.concatenate(cooccurrences), return_counts=True)
    pairs = pairs[match_counts + np.bitwise_count(masks[0]) // 8 >= min_matches]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _build_spanning_forest(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Columns:
    """Return edges from each node to the smallest node in its component, using union-find over the given row pairs."""
    node_ids, inverse = np.unique(nodes, return_inverse=True)
    left = inverse[left]
    right = inverse[right]
    roots = np.arange(len(node_ids))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    has_parent = node_ids[roots] != node_ids
    return {"a": node_ids[has_parent], "b": node_ids[roots[has_parent]]}
