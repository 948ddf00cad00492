"""Exact top-k inner product search with block-max pruning.

Based on Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning" (SIGIR
2024). A term is a (dimension, sign) pair. A block is a range of consecutive ids whose term maxima
give an upper bound on the score of any vector in it. Each query visits blocks in descending order
of upper bound, scores their forward index, and stops when the bound falls below its kth best score.
Pruning is more effective when neighbouring ids have similar vectors.

Candidates are partitioned into shards and queries into groups, both of bounded size. Each task
searches one (shard, group) tile, so neither side is broadcast or collected.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.llm.arrays import iter_runs, to_matrix
from sensorloom.llm.scratch import StoredTable, materialize

BLOCK_ROWS = 64
SHARD_VALUES = 1 << 20

_SHARD_TO_GROUP_RATIO = 8
_MIN_ROW_VALUES = 64
_MAX_BLOCKS_PER_WAVE = 16
_MAX_SCORE = np.iinfo(np.int64).max


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query as (query_id, rank, vec_id, score).

    Both inputs need vec_id and vector (an integer array); other columns are ignored. Ties are broken
    by ascending vec_id. Rows with a null id, vector or component are dropped, and ids are
    deduplicated by keeping the maximum vector. Shorter or empty vectors are zero-padded. Scores that
    overflow 64 bits are clamped to +/-(2**63 - 1). The result is empty if either input is empty.
    Each shard holds about `shard_values` vector components.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_table = _materialize_valid_vectors(queries)
    candidate_table = _materialize_valid_vectors(candidates)
    n_shards = max(math.ceil(candidate_table.size / shard_values), 1)
    n_groups = max(
        math.ceil(query_table.size * _SHARD_TO_GROUP_RATIO / shard_values), 1
    )

    block_id = F.expr(f"vec_id div {BLOCK_ROWS}")
    candidate_shards = candidate_table.rows.withColumns(
        {
            "is_query": F.lit(False),
            "shard": F.pmod(F.hash(block_id), n_shards),
            "group": F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))),
        }
    )
    query_groups = query_table.rows.withColumns(
        {
            "is_query": F.lit(True),
            "shard": F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))),
            "group": F.pmod(F.hash("vec_id"), n_groups),
        }
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, exclude_self)

    tiles = candidate_shards.unionByName(query_groups).groupBy("shard", "group")
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        tiles.applyInArrow(search, "query_id long, vec_id long, score long")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


class BlockSearch:
    """Top-k search of one shard for a batch of queries. `vectors` must be sorted by id.

    `scores` and `rows` hold each query's current top k, with an out-of-range index in `rows` marking
    an unfilled slot. `excluded_rows` gives one row index to exclude per query, or -1 for none.
    """

    def __init__(
        self,
        queries: np.ndarray,
        vectors: np.ndarray,
        excluded_rows: np.ndarray,
        k: int,
    ):
        self.scores = np.full((len(queries), k), -_MAX_SCORE)
        self.rows = np.full((len(queries), k), len(vectors))
        self.n_blocks_scored = 0
        dtype, self._products = _select_exact_arithmetic(queries, vectors)
        self._queries = queries.astype(dtype)
        self._vectors = vectors.astype(dtype)
        self._own_rows = excluded_rows

    def run(self) -> None:
        """Score blocks in growing batches until no upper bound reaches its query's kth best score."""
        bounds = self._bounds()
        order = np.argsort(-bounds, axis=1, kind="stable")
        n_visited = 0
        while n_visited < order.shape[1]:
            batch = order[
                :, n_visited : n_visited + min(n_visited + 1, _MAX_BLOCKS_PER_WAVE)
            ]
            should_score = (
                np.take_along_axis(bounds, batch, axis=1) >= self.scores[:, -1:]
            )
            if not should_score.any():
                break
            by_block = np.argsort(batch[should_score], kind="stable")
            query_idx, blocks = (
                np.nonzero(should_score)[0][by_block],
                batch[should_score][by_block],
            )
            self._admit(
                [
                    self._score(query_idx[span], blocks[span.start])
                    for span in iter_runs(blocks)
                ]
            )
            n_visited += batch.shape[1]

    def _bounds(self) -> np.ndarray:
        block_starts = np.arange(0, len(self._vectors), BLOCK_ROWS)
        maxima = np.maximum.reduceat(
            np.hstack([self._vectors, -self._vectors]), block_starts
        )
        term_weights = np.maximum(np.hstack([self._queries, -self._queries]), 0)
        return self._products(term_weights, maxima)

    def _score(self, query_idx: np.ndarray, block: int) -> tuple[np.ndarray, ...]:
        """Return (query, row, score) arrays for block rows scoring at least the query's kth best."""
        self.n_blocks_scored += len(query_idx)
        start = block * BLOCK_ROWS
        scores = self._products(
            self._queries[query_idx], self._vectors[start : start + BLOCK_ROWS]
        )
        hit_queries, hit_rows = np.nonzero(scores >= self.scores[query_idx, -1:])
        is_eligible = start + hit_rows != self._own_rows[query_idx[hit_queries]]
        hit_queries = hit_queries[is_eligible]
        hit_rows = hit_rows[is_eligible]
        return query_idx[hit_queries], start + hit_rows, scores[hit_queries, hit_rows]

    def _admit(self, hits: list[tuple[np.ndarray, ...]]) -> None:
        k = self.scores.shape[1]
        affected_queries = np.unique(
            np.concatenate([query_idx for query_idx, _, _ in hits])
        )
        current = (
            np.repeat(affected_queries, k),
            self.rows[affected_queries].ravel(),
            self.scores[affected_queries].ravel(),
        )
        query_idx, rows, scores = map(np.concatenate, zip(current, *hits))
        order = np.lexsort((rows, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], affected_queries)[:, None] + np.arange(k)
        ]
        self.rows[affected_queries], self.scores[affected_queries] = (
            rows[top_idx],
            scores[top_idx],
        )


def _materialize_valid_vectors(df: DataFrame) -> StoredTable:
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    )
    deduplicated = valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return materialize(
        deduplicated, weight=F.greatest(F.size("vector"), F.lit(_MIN_ROW_VALUES))
    )


def _search_tile(tile: pa.Table, k: int, exclude_self: bool) -> pa.Table:
    tile = tile.sort_by("vec_id")
    is_query = tile["is_query"].to_numpy()
    all_ids = tile["vec_id"].to_numpy()
    query_ids = all_ids[is_query]
    vec_ids = all_ids[~is_query]
    vectors = to_matrix(tile["vector"])
    excluded_rows = np.where(
        np.isin(query_ids, vec_ids) & exclude_self,
        np.searchsorted(vec_ids, query_ids),
        -1,
    )

    search = BlockSearch(vectors[is_query], vectors[~is_query], excluded_rows, k)
    search.run()
    is_hit = search.rows < len(vec_ids)
    return pa.table(
        {
            "query_id": query_ids[np.nonzero(is_hit)[0]],
            "vec_id": vec_ids[search.rows[is_hit]],
            "score": search.scores[is_hit],
        }
    )


def _select_exact_arithmetic(
    queries: np.ndarray, vectors: np.ndarray
) -> tuple[type, Callable]:
    """Return a dtype and inner product function: doubles if all sums fit 53 bits, else Python ints."""
    max_magnitudes = (
        np.abs(matrix.astype(float)).max(initial=1) for matrix in (queries, vectors)
    )
    if math.prod(max_magnitudes) * queries.shape[1] < 2**53:
        return float, lambda a, b: (a @ b.T).astype(np.int64)
    return object, lambda a, b: (a @ b.T).clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
