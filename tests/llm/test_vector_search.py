"""Test top-k vector search against brute-force pairwise scoring."""

import math

import numpy as np
from pyspark.sql import functions as F

from probelake.llm.ball_tree import MIN_SCORE, TopKSearch
from probelake.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from probelake.llm.vector_search import quantize, top_k
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_query_matches_reference_sql(spark, sample_tables):
    assert_matches_sql(
        nearest_vectors(spark, sample_tables), NEAREST_VECTORS_SQL, sample_tables
    )


def test_handles_ties_and_frequent_vector_across_shards_blocks_and_rounds(spark):
    points = np.random.default_rng(1).integers(-3, 4, (4000, 4))
    points[::3] = [3, 3, 3, 3]
    rows = list(enumerate(points.tolist()))
    candidates_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    neighbors_df = top_k(
        candidates_df.filter("vec_id % 16 = 0"), candidates_df, k=5, shard_values=800
    )
    assert_same_rows(neighbors_df, list(brute_force_top_k(rows[::16], rows, 5)))


def test_row_duplicated_more_than_k_times_fills_multiple_ranks(spark):
    rows = [(1, [9, 0]), (2, [0, 9]), *[(3, [5, 5])] * 3000, *[(4, [6, 1])] * 2]
    candidates_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    neighbors_df = top_k(
        candidates_df.filter("vec_id <= 3"), candidates_df, k=5, shard_values=100
    )
    assert_same_rows(neighbors_df, list(brute_force_top_k(rows[:3], rows, 5)))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [2**30 + 1, -1]),
        (5, [2**30 + 3, 7]),
        (2, [3]),
    ]
    rows = [*valid_rows, (6, None), (7, [1, None]), (None, [9, 9])]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(
        {"shard": F.lit(0), "score": F.lit(0)}
    )
    assert_same_rows(
        top_k(vectors_df, vectors_df, k=9),
        list(brute_force_top_k(valid_rows[:-1], valid_rows, 9)),
    )
    assert top_k(vectors_df, vectors_df.limit(0), k=1).isEmpty()
    assert top_k(vectors_df.limit(0), vectors_df, k=1).isEmpty()


def test_quantize_rounds_down_and_maps_non_finite_components_to_null(spark):
    vectors_df = spark.createDataFrame(
        [([0.999, -0.001, math.inf, math.nan, None],)], "v array<float>"
    )
    assert rows_of(vectors_df.select(quantize(F.col("v")))) == [
        ([255, -1, None, None, None],)
    ]


def test_bounds_prune_clustered_points_and_high_score_threshold_prunes_all():
    rng = np.random.default_rng(2)
    points = rng.integers(-999, 999, (40, 6)).repeat(500, axis=0) + rng.integers(
        0, 9, (20000, 6)
    )
    ids = np.arange(len(points))

    def run_search(score_threshold: int) -> TopKSearch:
        search = TopKSearch(
            -1 - ids[:50], points[::400], np.full(50, score_threshold), k=3
        )
        search.run(ids, points)
        return search

    baseline = run_search(MIN_SCORE)
    assert (baseline.scores == -np.sort(-points[::400] @ points.T)[:, :3]).all()
    assert baseline.scored_pairs < 0.2 * 50 * len(points)
    assert run_search(10**9).scored_pairs == 0


def test_scores_saturate_on_int64_overflow():
    search = TopKSearch(np.array([0]), np.array([[2**40]]), np.array([MIN_SCORE]), k=2)
    search.run(np.array([1, 2]), np.array([[2**40], [-(2**40)]]))
    assert search.scores.tolist() == [[2**63 - 1, MIN_SCORE + 1]]
