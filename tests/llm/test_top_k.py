import math

import duckdb
import numpy as np
import pytest

from rowtide.llm import queries
from rowtide.llm.top_k import Tiling, assign_tiles, top_inner_products
from tests.compare import assert_same_rows

SMALL_TILES = Tiling(pivots=24, queries=8, rows=100)


def create_vectors_df(spark, rows, element_type="long"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    ).coalesce(2)


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(0)
    return list(
        enumerate(
            (
                100 * np.eye(6, dtype=int)[np.arange(600) % 6]
                + rng.integers(-3, 4, (600, 6))
            ).tolist()
        )
    )


def test_search_is_exact_with_ties_skew_and_mixed_dimensions(spark, clustered):
    edge_case_vectors = [
        [0] * 6,
        [],
        [1],
        [-50, -50, 3, 0, 0, 0, 9],
        [0, 1, 0, 0, 0, 0],
        *[[100, 0, 0, 0, 0, 0]] * 300,
    ]
    candidate_rows = clustered + list(enumerate(edge_case_vectors, 1000))
    query_rows = [*candidate_rows[::7], *candidate_rows[600:605], (5000, [1] * 9)]
    result_df = top_inner_products(
        create_vectors_df(spark, query_rows),
        create_vectors_df(spark, candidate_rows),
        5,
        tiling=SMALL_TILES,
    )
    assert_same_rows(
        result_df, brute_force_top_k(dict(query_rows).items(), candidate_rows, 5)
    )


def test_bounds_prune_most_candidates_per_query_group(spark, clustered):
    queries_df, candidates_df, _ = assign_tiles(
        create_vectors_df(spark, clustered[::7]),
        create_vectors_df(spark, clustered),
        6,
        SMALL_TILES,
    )
    n_groups = queries_df.select("group").distinct().count()
    assert n_groups > 4 and candidates_df.select(
        "group", "vec_id"
    ).distinct().count() < 0.4 * n_groups * len(clustered)


def test_tile_size_scales_with_input_up_to_memory_limit():
    small, large = (
        Tiling().fitted(n_rows // 20, n_rows, width=64, cores=1000)
        for n_rows in (10**6, 10**9)
    )
    assert (10**6 // 20 / small.queries) * (10**6 / small.rows) >= 1000
    assert large == Tiling()
    wide = Tiling().fitted(10**8, 10**9, width=4096, cores=1000)
    assert max(wide.queries, wide.rows) * 4096 * 8 <= 64 * 2**20


def test_pruning_within_single_large_tile_is_exact(spark, clustered):
    increasing_norm_rows = [(1000 + i, [0, 0, 0, 0, 1, i]) for i in range(100)]
    vectors_df = create_vectors_df(spark, clustered + increasing_norm_rows)
    result_df = top_inner_products(vectors_df, vectors_df, 3, tiling=Tiling(pivots=24))
    assert_same_rows(
        result_df,
        brute_force_top_k(
            clustered + increasing_norm_rows, clustered + increasing_norm_rows, 3
        ),
    )


def test_each_side_is_losslessly_downcast_to_narrowest_type(spark):
    query_rows = [(9, [127, -127, 1])]
    candidate_rows = [(vec_id, [2**15, -(2**17), vec_id]) for vec_id in range(4)]
    assignments = assign_tiles(
        create_vectors_df(spark, query_rows),
        create_vectors_df(spark, candidate_rows),
        3,
        SMALL_TILES,
    )
    assert [dict(df.dtypes)["embedding"] for df in assignments[:2]] == [
        "array<tinyint>",
        "array<int>",
    ]
    result_df = top_inner_products(
        create_vectors_df(spark, query_rows),
        create_vectors_df(spark, candidate_rows),
        2,
    )
    assert_same_rows(result_df, brute_force_top_k(query_rows, candidate_rows, 2))


def test_ignores_invalid_vectors_and_handles_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1.5, 2.0]), (2, [-1.0, 0.25]), (3, [4.0, 4.0])]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [1.0, -math.inf]),
        (None, [9.0, 9.0]),
        valid_rows[0],
    ]
    vectors_df = create_vectors_df(
        spark, valid_rows + invalid_rows, "float"
    ).selectExpr("*", "'x' AS cell", "1 AS score")
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 20),
        brute_force_top_k(valid_rows, valid_rows, 20),
    )
    assert top_inner_products(vectors_df, vectors_df.limit(0), 20).collect() == []
    assert top_inner_products(vectors_df.limit(0), vectors_df, 20).collect() == []


def test_integer_scores_stay_exact_beyond_double_precision(spark):
    rows = [(vec_id, [2**30, vec_id]) for vec_id in range(4)]
    assert_same_rows(
        top_inner_products(
            create_vectors_df(spark, rows), create_vectors_df(spark, rows), 2
        ),
        brute_force_top_k(rows, rows, 2),
    )


def test_query_matches_reference_sql(spark, data_root):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_root}/sf0.1/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.TOP_NEIGHBOURS_SQL).fetchall()
    assert_same_rows(queries.top_neighbours(spark, f"{data_root}/sf0.1"), expected)
