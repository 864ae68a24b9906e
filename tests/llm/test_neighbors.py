import math

import numpy as np
from pyspark.sql.functions import col

from panelmend.llm import jobs, neighbors
from panelmend.session import literal_table
from tests.llm.made_up import with_colliding_columns

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries: list, candidates: list, k: int = 5) -> list[tuple]:
    def filter_valid(rows: list) -> list:
        return [
            (n, tuple(v))
            for n, v in rows
            if n is not None and v is not None and None not in v
        ]

    hits = []
    for query_id, query in set(filter_valid(queries)):
        others = (
            (n, vector) for n, vector in filter_valid(candidates) if n != query_id
        )
        scored = sorted(
            (-sum(map(math.prod, zip(query, v, strict=False))), n) for n, v in others
        )
        hits += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(scored[:k], start=1)
        ]
    return sorted(hits)


def assert_matches_brute_force(
    spark, queries: list, candidates: list, **options
) -> None:
    dfs = (
        with_colliding_columns(literal_table(spark, r, SCHEMA))
        for r in (queries, candidates)
    )
    assert sorted(neighbors.top_k(*dfs, **options).collect()) == brute_force_top_k(
        queries, candidates
    )


def generate_clustered_vectors(n_rows: int) -> list[tuple]:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(8, 6))
    points = centroids[rng.integers(8, size=n_rows)] + rng.normal(0, 0.05, (n_rows, 6))
    normalized = 1000 * points / np.linalg.norm(points, axis=1, keepdims=True)
    return list(enumerate(normalized.astype(int).tolist()))


def test_unequal_lengths_ties_and_edge_cases_in_small_tiles(spark):
    rng = np.random.default_rng(1)
    rows = [
        (n, (rng.integers(-3, 4, 4) * (1 + n % 7)).tolist()) for n in range(-20, 200)
    ]
    rows += [(n, [9, 9, -9, 0]) for n in range(200, 320)]
    edge_cases = [
        (400, None),
        (401, [1, None]),
        (None, [50] * 4),
        (402, []),
        (403, [0] * 4),
        (404, [40]),
    ]
    edge_cases += [
        (405, [1, 1, 1, 1, 90]),
        (406, [30] * 4),
        (406, [30] * 4),
        (406, [-30] * 4),
    ]
    assert_matches_brute_force(
        spark,
        rows[::10] + edge_cases,
        rows + edge_cases,
        tile_queries=8,
        tile_candidates=60,
    )


def test_pruning_limits_replication_of_clustered_data(spark):
    rows = generate_clustered_vectors(1500)
    assert_matches_brute_force(spark, rows[::20], rows)
    dfs = literal_table(spark, rows[::20], SCHEMA), literal_table(spark, rows, SCHEMA)
    queries_df, candidates_df, _ = neighbors.route_to_cells(*dfs, k=5)
    assert (
        candidates_df.count()
        < 0.3 * len(rows) * queries_df.select("group").distinct().count()
    )


def test_small_groups_share_unpruned_candidates(spark):
    rows = list(
        enumerate(np.random.default_rng(2).integers(-99, 100, (600, 32)).tolist())
    )
    dfs = literal_table(spark, rows[::10], SCHEMA), literal_table(spark, rows, SCHEMA)
    queries_df, candidates_df, _ = neighbors.route_to_cells(*dfs, k=5)
    assert queries_df.select("group").distinct().count() > 4
    assert candidates_df.count() <= len(rows)
    assert_matches_brute_force(spark, rows[::10], rows, tile_queries=25)


def test_scores_beyond_double_precision_with_fewer_than_k_candidates(spark):
    rows = [(0, [2**30, 1]), (1, [2**30, 0]), (2, [2**30, 1]), (3, [-(2**30), 5])]
    assert_matches_brute_force(spark, rows, rows)


def test_no_queries_or_no_candidates(spark):
    for queries, candidates in (
        ([], [(1, [1])]),
        ([(1, [1])], []),
        ([(1, [1])], [(1, [1])]),
    ):
        assert_matches_brute_force(spark, queries, candidates)


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001, 0.0039], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = literal_table(spark, [(vector,) for vector in vectors], "v array<float>")
    actual = [row[0] for row in df.select(neighbors.quantize(col("v"))).collect()]
    assert actual == [[128, -1, 0], [], None, None, None, None]


def test_job_matches_brute_force(spark, sample_dir):
    embeddings = jobs.read_corpus_table(spark, sample_dir, "embeddings").collect()
    rows = [
        (row.vec_id, [math.floor(256 * x) for x in row.embedding]) for row in embeddings
    ]
    expected = brute_force_top_k([row for row in rows if row[0] % 50 == 0], rows)
    assert sorted(jobs.search_embeddings(spark, sample_dir).collect()) == expected
