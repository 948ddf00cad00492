"""Tests for top-k vector search, using brute-force scoring as the reference."""

import math
import random

import numpy as np
import pytest

from sensorloom.llm import jobs
from sensorloom.llm.search import BLOCK_ROWS, BlockSearch, top_k
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from tests.tables import frame

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k, skip_own_id=True):
    max_score = 2**63 - 1
    for query_id, query in queries:
        scored = sorted(
            (
                -max(
                    -max_score,
                    min(max_score, sum(a * b for a, b in zip(query, vector))),
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id or not skip_own_id
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        )


def test_sample_results_match_reference_sql(spark, sample_dir):
    result = jobs.search_embeddings(spark, sample_dir)
    assert_matches_sql(result, jobs.NEAREST_VECTORS_SQL, sample_dir)


def test_handles_ties_and_skew_across_shards_and_groups(spark):
    rng = random.Random(0)
    rows = [
        (n, [rng.randint(-2, 2) if n % 3 else 2 for _ in range(4)])
        for n in range(-300, 700)
    ]
    queries = rows[::17]
    input_dfs = frame(spark, queries, VECTORS_SCHEMA), frame(
        spark, rows, VECTORS_SCHEMA
    )
    result = top_k(*input_dfs, 7, shard_values=15_000)
    assert_same_rows(result, brute_force_top_k(queries, rows, 7))


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_handles_edge_case_vectors(spark, skip_own_id):
    valid_rows = [
        (1, []),
        (2, [3]),
        (3, [-1, 2, 5]),
        (4, [2**31 + 1, 1]),
        (5, [-(2**63), 2**62]),
    ]
    valid_rows += [(6, [1] * 5_000)]
    ignored_rows = [(7, None), (8, [1, None]), (None, [9]), (2, [3]), (2, [1])]
    df = with_conflicting_columns(
        frame(spark, valid_rows + ignored_rows, VECTORS_SCHEMA),
        "shard group score rank is_query",
    )
    result = top_k(df, df, 20, skip_own_id)
    assert_same_rows(result, brute_force_top_k(valid_rows, valid_rows, 20, skip_own_id))


def test_empty_queries_or_candidates_return_no_rows(spark):
    df = frame(spark, [(1, [1])], VECTORS_SCHEMA)
    assert top_k(df, df.limit(0), 3).isEmpty() and top_k(df.limit(0), df, 3).isEmpty()


def test_floors_embeddings_and_excludes_non_finite_vectors(spark, tmp_path):
    rows = [
        (0, [-0.001, 0.5]),
        (1, [1.0, 0.02]),
        (2, [3e38, 0.0]),
        (3, None),
        (4, [None, 1.0]),
    ]
    rows += [(20, [math.nan, 1.0]), (40, [-math.inf, 1.0])]
    embeddings = frame(spark, rows, "vec_id long, embedding array<float>")
    embeddings.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = [(0, 1, 1, -64 + 32), (0, 2, 2, -(2**63 - 1))]
    assert_same_rows(jobs.search_embeddings(spark, str(tmp_path)), expected)


def test_prunes_dissimilar_blocks():
    rng = np.random.default_rng(0)
    centroids = np.repeat(rng.integers(-40, 40, (100, 16)), BLOCK_ROWS, axis=0)
    vectors = centroids + rng.integers(-3, 4, centroids.shape)
    queries = vectors[::100]
    search = BlockSearch(queries, vectors, np.full(len(queries), -1), 10)
    search.run()
    assert (
        search.rows == np.argsort(-queries @ vectors.T, axis=1, kind="stable")[:, :10]
    ).all()
    assert search.n_blocks_scored < 0.1 * 100 * len(queries)
