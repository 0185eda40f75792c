"""Exact top-k maximum inner product search, implemented as a Voronoi kNN join (Lu et al., VLDB 2012).

Data vectors are augmented with an extra dimension that gives them equal norms, and queries are scaled to that
norm. This reduces the problem to nearest-neighbour search, where the triangle inequality applies. Both sides are
partitioned into cells by nearest pivot. Per-cell statistics bound the kNN distance of each query cell, and a data
vector is replicated only to the groups of cells for which it is a candidate. Each group is scored by matrix
multiplication in tiles of bounded size, and the results are merged. Within a tile, the same bounds prune candidates
for each small batch of neighbouring queries.
"""

import math
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, row_number, xxhash64
from pyspark.sql.types import IntegralType

from rowtide.llm.arrays import counts_to_offsets, split_by_weight
from rowtide.llm.corpus import map_batches, deduplicate_by_key
from rowtide.workspace import materialize

MAX_PIVOTS = 1024
_ROUNDING_TOLERANCE = 1e-5
_SCORE_BATCH_SIZE = 2**20
_QUERY_BATCH_SIZE = 256
# The maximum number of vector components per tile side, and the minimum side length that justifies a task.
_TILE_COMPONENTS = 2**23
_MIN_TILE_SIDE = 1024
_INTEGER_BITS = {"byte": 8, "short": 16, "int": 32}


@dataclass(frozen=True)
class Tiling:
    """The number of hash-sampled pivots and the per-task query and data row limits. None affects the result."""

    pivots: int = 256
    queries: int = 2**16
    rows: int = 2**17

    def __post_init__(self):
        if not 0 < self.pivots <= MAX_PIVOTS:
            raise ValueError(
                f"routes between cells are broadcast, so there can be at most {MAX_PIVOTS} pivots"
            )

    def fitted(self, n_queries: int, n_rows: int, width: int, cores: int) -> Self:
        """Shrink tiles only enough to fit in memory and use all cores, since larger tiles reduce replication."""
        max_vectors = max(_TILE_COMPONENTS // max(width, 1), 1)
        tile_side = max(math.isqrt(n_queries * n_rows // (2 * cores)), _MIN_TILE_SIDE)
        queries_per_tile = min(self.queries, max_vectors, tile_side, n_queries)
        return replace(
            self,
            queries=queries_per_tile,
            rows=min(self.rows, max_vectors, tile_side**2 // queries_per_tile),
        )


class TileAssignments(NamedTuple):
    """Query and data vectors assigned to tiles, with the pruning bounds.

    A vector in cell j is a candidate for queries in cell i only if its pivot distance is at least ``least[i, j]``.
    """

    queries: DataFrame
    data: DataFrame
    least: np.ndarray


class _Cells(NamedTuple):
    """Materialized vectors with their ``cell`` and pivot ``distance``, plus each cell's row count and radius."""

    vectors: DataFrame
    counts: np.ndarray
    radii: np.ndarray


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    exclude_self: bool = True,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return up to ``k`` top-scoring data vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must have ``vec_id`` and ``embedding``. Ranks start at 1, and ties are broken by ascending ``vec_id``.
    With ``exclude_self``, a query never matches the vector with the same id. Scores are exact integers if both
    inputs have integer embeddings, and doubles otherwise. Inputs are deduplicated by id and filtered with
    ``filter_valid_vectors``, and shorter vectors are zero-padded.
    """
    if k < 1:
        raise ValueError("a search needs at least one result for each query")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, data)
    )
    numeric_type = "long" if is_integral else "double"
    assignments = assign_tiles(
        _prepare_vectors(queries, numeric_type),
        _prepare_vectors(data, numeric_type),
        k + exclude_self,
        tiling,
    )
    if assignments is None:
        return data.sparkSession.createDataFrame(
            [], f"query_id long, rank int, vec_id long, score {numeric_type}"
        )
    grouped_queries, grouped_data = (
        df.groupBy("group", "share", "block")
        for df in (assignments.queries, assignments.data)
    )
    lower_bounds = assignments.least

    def search_tile(tile_queries: pa.Table, tile_data: pa.Table) -> pa.Table:
        return _top_k_in_tile(
            tile_queries.sort_by("cell"),
            tile_data.sort_by("vec_id"),
            lower_bounds,
            k,
            exclude_self,
        )

    candidates = grouped_queries.cogroup(grouped_data).applyInArrow(
        search_tile, f"query_id long, vec_id long, score {numeric_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and an embedding whose components are all finite."""
    return vectors.where(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('infinity'))"
    )


def assign_tiles(
    queries: DataFrame, data: DataFrame, k: int, tiling: Tiling
) -> TileAssignments | None:
    """Assign queries and data to tiles (``group``, ``share``, ``block``). Return None if either input is empty."""
    width, max_norm = data.selectExpr(
        "max(size(embedding))",
        "sqrt(max(aggregate(embedding, 0D, (sum, x) -> sum + double(x) * x)))",
    ).first()
    if width is None:
        return None
    pivot_sample = data.orderBy(xxhash64("vec_id")).limit(tiling.pivots).toArrow()
    pivots = _order_pivots_by_proximity(
        _augment_data(
            width, max_norm or 1.0, pivot_sample["embedding"].combine_chunks()
        )
    )
    data, data_counts, data_radii = _assign_cells(
        data, pivots, partial(_augment_data, width, max_norm or 1.0)
    )
    queries, query_counts, query_radii = _assign_cells(
        queries, pivots, partial(_augment_queries, width)
    )
    if not query_counts.any():
        return None
    tiling = tiling.fitted(
        int(query_counts.sum()),
        int(data_counts.sum()),
        width,
        data.sparkSession.sparkContext.defaultParallelism,
    )

    # search_radii[i] bounds the kNN distance of every query in cell i, so a vector in cell j is a candidate only
    # if it is at least lower_bounds[i, j] away from its own pivot.
    pivot_distances = _pairwise_distances(pivots, pivots)
    nearest_distances = _smallest_pivot_distances(data, len(pivots), k)
    search_radii = query_radii + [
        np.partition((row[:, None] + nearest_distances).ravel(), k - 1)[k - 1]
        for row in pivot_distances
    ]
    lower_bounds = (
        pivot_distances - (query_radii + search_radii + _ROUNDING_TOLERANCE)[:, None]
    )
    query_routes, data_routes = [], []
    query_cells = np.flatnonzero(query_counts)
    for group, (start, end) in enumerate(
        split_by_weight(query_counts[query_cells], tiling.queries)
    ):
        group_cells = query_cells[start:end]
        group_bounds = lower_bounds[group_cells].min(axis=0)
        candidate_cells = np.flatnonzero(
            (data_counts > 0) & (data_radii >= group_bounds)
        )
        n_shares = max(round(query_counts[group_cells].sum() / tiling.queries), 1)
        n_blocks = -(-int(data_counts[candidate_cells].sum()) // tiling.rows)
        query_routes += [
            (cell, group, n_shares, n_blocks, 0.0) for cell in group_cells.tolist()
        ]
        data_routes += [
            (cell, group, n_shares, n_blocks, group_bounds[cell].item())
            for cell in candidate_cells.tolist()
        ]

    def route_to_tiles(
        df: DataFrame, routes: list[tuple], hash_col: str, replica_col: str
    ) -> DataFrame:
        routing_table = df.sparkSession.createDataFrame(
            routes, "cell int, group int, shares long, blocks long, least double"
        )
        joined = df.join(broadcast(routing_table), "cell").where("distance >= least")
        tile_exprs = [
            f"pmod(xxhash64(vec_id), {hash_col}s) AS {hash_col}",
            f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}",
        ]
        return joined.selectExpr(
            "vec_id", "embedding", "cell", "distance", "group", *tile_exprs
        )

    return TileAssignments(
        route_to_tiles(queries, query_routes, "share", "block"),
        route_to_tiles(data, data_routes, "block", "share"),
        lower_bounds,
    )


def _prepare_vectors(df: DataFrame, element_type: str) -> DataFrame:
    df = df.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"cast(embedding AS array<{element_type}>) AS embedding",
    )
    return filter_valid_vectors(deduplicate_by_key(df, "vec_id", "embedding"))


def _to_padded_matrix(vectors: pa.ListArray, width: int = 0) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the maximum vector length or ``width``, whichever is larger."""
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _augment_data(width: int, longest: float, vectors: pa.ListArray) -> np.ndarray:
    scaled = _to_padded_matrix(vectors, width) / longest
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _augment_queries(width: int, vectors: pa.ListArray) -> np.ndarray:
    matrix = _to_padded_matrix(vectors, width)[:, :width].astype(np.float64)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.column_stack(
        [matrix / np.where(norms > 0, norms, 1), np.zeros(len(matrix))]
    )


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def _assign_cells(vectors: DataFrame, pivots: np.ndarray, augment) -> _Cells:
    """Assign each vector to its nearest pivot. Downcast integers to the narrowest type to reduce replication cost."""

    def assign_batches(batches):
        for batch in batches:
            for start in range(
                0, len(batch), chunk_size := _SCORE_BATCH_SIZE // len(pivots)
            ):
                ids, embeddings = batch.slice(start, chunk_size).columns
                distances = _pairwise_distances(augment(embeddings), pivots)
                yield {
                    "vec_id": ids,
                    "embedding": embeddings,
                    "cell": distances.argmin(1),
                    "distance": distances.min(1),
                }

    element_type = vectors.schema["embedding"].dataType.elementType
    schema = f"vec_id long, embedding array<{element_type.simpleString()}>, cell int, distance double"
    assigned = materialize(map_batches(vectors, assign_batches, schema))
    magnitude = expr(
        "greatest(double(array_max(embedding)), -double(array_min(embedding)), 0D)"
    )
    cell_stats = assigned.groupBy("cell").agg(
        F.count("*"), F.max("distance"), F.max(magnitude)
    )
    counts, radii, max_magnitude = (
        np.zeros(len(pivots), np.int64),
        np.zeros(len(pivots)),
        0.0,
    )
    for cell, count, radius, cell_magnitude in cell_stats.collect():
        counts[cell], radii[cell], max_magnitude = (
            count,
            radius,
            max(max_magnitude, cell_magnitude),
        )
    narrowest_type = next(
        (
            name
            for name, bits in _INTEGER_BITS.items()
            if max_magnitude < 2 ** (bits - 1)
        ),
        None,
    )
    if narrowest_type and isinstance(element_type, IntegralType):
        assigned = assigned.withColumn(
            "embedding", col("embedding").cast(f"array<{narrowest_type}>")
        )
    return _Cells(assigned, counts, radii)


def _smallest_pivot_distances(assigned: DataFrame, n_cells: int, k: int) -> np.ndarray:
    """Return the ``k`` smallest distances to the pivot in each cell, padded with infinity."""
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    ranked = (
        assigned.select("cell", "distance", rank.alias("place"))
        .where(col("place") <= k)
        .toArrow()
    )
    distances = np.full((n_cells, k), np.inf)
    distances[ranked["cell"].to_numpy(), ranked["place"].to_numpy() - 1] = ranked[
        "distance"
    ].to_numpy()
    return distances


def _order_pivots_by_proximity(pivots: np.ndarray) -> np.ndarray:
    """Order the pivots along a greedy nearest-neighbour path so that nearby cells share a group."""
    distances = _pairwise_distances(pivots, pivots)
    order = [0]
    unvisited = list(range(1, len(pivots)))
    while unvisited:
        order.append(unvisited.pop(distances[order[-1], unvisited].argmin()))
    return pivots[order]


def _top_k_in_tile(
    queries: pa.Table,
    data: pa.Table,
    lower_bounds: np.ndarray,
    k: int,
    exclude_self: bool,
) -> pa.Table:
    """Return each query's top matches in the tile, up to ``k + 1``. Queries must be sorted by cell and data by id."""
    query_ids, query_cells = (queries[name].to_numpy() for name in ("vec_id", "cell"))
    data_ids, data_cells, distances = (
        data[name].to_numpy() for name in ("vec_id", "cell", "distance")
    )
    data_matrix = _to_padded_matrix(data["embedding"].combine_chunks())
    query_matrix = _to_padded_matrix(
        queries["embedding"].combine_chunks(), data_matrix.shape[1]
    )[:, : data_matrix.shape[1]]
    score_dtype, compute_dtype = (
        (np.int64, _select_exact_dtype(query_matrix, data_matrix))
        if data_matrix.dtype.kind == "i"
        else (np.float64, np.float64)
    )
    query_matrix = query_matrix.astype(compute_dtype, copy=False)
    data_matrix = data_matrix.astype(compute_dtype, copy=False)
    results = [(query_ids[:0], data_ids[:0], np.zeros(0, score_dtype))]
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        candidates = np.flatnonzero(
            distances >= lower_bounds[query_cells[batch]].min(axis=0)[data_cells]
        )
        if n_matches := min(k + exclude_self, len(candidates)):
            rows, scores = _top_k_rows(
                query_matrix[batch], data_matrix, candidates, n_matches
            )
            results.append(
                (
                    np.repeat(query_ids[batch], n_matches),
                    data_ids[rows.ravel()],
                    scores.ravel().astype(score_dtype),
                )
            )
    result_query_ids, result_data_ids, scores = map(np.concatenate, zip(*results))
    table = pa.table(
        {"query_id": result_query_ids, "vec_id": result_data_ids, "score": scores}
    )
    return table.filter(result_query_ids != result_data_ids) if exclude_self else table


def _select_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype that exactly represents every partial sum of these integer vectors' inner products."""
    score_bound = np.linalg.norm(left, axis=1).max(initial=0) * np.linalg.norm(
        right, axis=1
    ).max(initial=0)
    for dtype, bits in ((np.float32, 23), (np.float64, 52), (np.int64, 63)):
        if score_bound < 2.0**bits:
            return dtype
    raise OverflowError("inner products of these vectors may not fit in 64 bits")


def _top_k_rows(
    queries: np.ndarray, data: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of each query's top ``k`` rows of ``data`` among ``candidates``.

    Candidates are scanned in order, in chunks of increasing size. Only those that exceed a query's current k-th best
    score are merged in, which quickly prunes most rows and breaks ties in favour of the earlier row.
    """
    top_rows = np.tile(candidates[:k], (len(queries), 1))
    top_scores = queries @ data[candidates[:k]].T
    top_query_indices = np.repeat(np.arange(len(queries)), k)
    n_scanned = k
    while len(
        chunk := candidates[
            n_scanned : n_scanned + min(n_scanned, _SCORE_BATCH_SIZE // len(queries))
        ]
    ):
        scores = queries @ data[chunk].T
        n_scanned = n_scanned + len(chunk)
        query_indices, chunk_indices = np.divmod(
            np.flatnonzero(scores > top_scores.min(axis=1, keepdims=True)), len(chunk)
        )
        top_rows = np.append(top_rows, chunk[chunk_indices])
        top_scores = np.append(top_scores, scores[query_indices, chunk_indices])
        query_indices = np.append(top_query_indices, query_indices)
        top_indices = np.lexsort((-top_scores, query_indices))[
            counts_to_offsets(np.bincount(query_indices))[:-1, None] + np.arange(k)
        ]
        top_rows = top_rows[top_indices]
        top_scores = top_scores[top_indices]
    return top_rows, top_scores
