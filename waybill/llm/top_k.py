"""Exact top-k inner product search using Fagin's threshold algorithm.

Vectors and queries are hash-partitioned into bounded-size blocks, and each task searches one vector
block for one query block. It sorts the vectors along each dimension and scans those lists from their
highest-scoring ends. The values at the current depth give an upper bound on any unseen vector's score,
and a query stops once that bound cannot beat its k-th result. Spark then merges the per-block results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.arrays import from_list_array
from waybill.llm.workers import prepare_workers

_QUERIES_PER_BATCH = 256
_LONG = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if the vector or any component is null or non-finite."""
    is_valid = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(
        is_valid, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


class SortedLists:
    """A block of integer vectors in ascending id order, with a sorted index for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.scores_computed = 0

    def top_k(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, vector id and score of each query's top ``k`` results, excluding its own id.

        All active queries scan the sorted lists together, doubling the depth on each iteration.
        """
        num_vectors, num_dims = self.vectors.shape
        # Rank by a single sort key, score * num_vectors - row index, so that ties go to the smaller id.
        top_keys = np.full((len(queries), k), -math.inf, queries.dtype)
        unseen = np.ones(num_vectors, bool)
        active = np.arange(len(queries))
        depth = 0
        while len(active) and unseen.any():
            weights = queries[active]
            next_depth = min(2 * depth + 1, num_vectors)
            low_rows = self.order[depth:next_depth, (weights < 0).any(axis=0)]
            high_rows = self.order[::-1][depth:next_depth, (weights >= 0).any(axis=0)]
            candidate_rows = np.union1d(low_rows, high_rows)
            new_rows = candidate_rows[unseen[candidate_rows]]
            unseen[new_rows] = False
            depth = next_depth

            sort_keys = weights @ self.vectors[new_rows].T * num_vectors - new_rows
            sort_keys[query_ids[active, None] == self.ids[new_rows]] = -math.inf
            self.scores_computed += sort_keys.size
            top_keys[active] = np.partition(
                np.hstack([top_keys[active], sort_keys]), -k, axis=1
            )[:, -k:]

            low, high = self.vectors[
                self.order[[depth - 1, -depth]], np.arange(num_dims)
            ]
            threshold = np.maximum(weights * low, weights * high).sum(axis=1)
            active = active[top_keys[active].min(axis=1) < threshold * num_vectors]
        query_indices, result_indices = np.nonzero(top_keys > -math.inf)
        result_keys = top_keys[query_indices, result_indices]
        rows = -result_keys % num_vectors
        return (
            query_indices,
            self.ids[rows.astype(np.int64)],
            (result_keys + rows) // num_vectors,
        )


def _to_matrix(
    values: np.ndarray, offsets: np.ndarray, num_dims: int, dtype: type
) -> np.ndarray:
    matrix = np.zeros((len(offsets) - 1, num_dims), np.int64)
    matrix[np.arange(num_dims) < np.diff(offsets)[:, None]] = values
    return matrix.astype(dtype)


def _search_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    vectors = vectors.sort_by("id")
    flattened = [from_list_array(table["vector"]) for table in (queries, vectors)]
    num_dims = max(int(np.diff(offsets).max(initial=1)) for _, offsets in flattened)
    max_product = math.prod(
        max(int(values.max(initial=1)), -int(values.min(initial=0)))
        for values, _ in flattened
    )
    # float64 multiplies fastest and is exact below 2**53. Fall back to Python integers beyond that.
    dtype = (
        np.float64 if (max_product * num_dims + 1) * len(vectors) < 2**53 else object
    )
    query_matrix, vector_matrix = (
        _to_matrix(*arrays, num_dims, dtype) for arrays in flattened
    )
    index = SortedLists(vectors["id"].to_numpy(), vector_matrix)
    query_ids = queries["id"].to_numpy()
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch_slice = slice(start, start + _QUERIES_PER_BATCH)
        query_indices, vector_ids, scores = index.top_k(
            query_ids[batch_slice], query_matrix[batch_slice], k
        )
        results.append(
            np.stack(
                [
                    query_ids[batch_slice][query_indices],
                    vector_ids,
                    scores.clip(_LONG.min, _LONG.max).astype(np.int64),
                ]
            )
        )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr(
        "bigint(vec_id) AS id", "cast(vector AS array<bigint>) AS vector"
    )
    return typed.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def assign_vector_blocks(
    df: DataFrame, block_col: str, num_blocks: int, copies: int
) -> DataFrame:
    """Hash (``id``, ``vector``) rows evenly into blocks, keeping at most ``copies`` occurrences of each distinct row."""
    block_id = F.pmod(F.xxhash64("id", "vector"), F.lit(num_blocks)).cast("int")
    repeated_block_id = F.explode(
        F.array_repeat(block_id, F.least("count", F.lit(copies)).cast("int"))
    )
    return (
        df.groupBy("id", "vector")
        .count()
        .select("id", "vector", repeated_block_id.alias(block_col))
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    query_block: int = 8192,
    vector_block: int = 16384,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query never
    matches its own id, and ties go to the smaller id. Rows with a null id, vector or component are
    dropped, and shorter vectors are zero-padded. Queries are deduplicated, whereas a duplicate vector
    is returned once per occurrence. Scores that overflow 64 bits are clamped to the bigint range.
    The result is empty if either input is empty. Block sizes bound per-task memory and do not affect
    the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_workers(vectors.sparkSession)

    def explode_block_ids(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def search(block_queries: pa.Table, block_vectors: pa.Table) -> pa.Table:
        return _search_block(block_queries, block_vectors, k)

    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    num_query_blocks = queries.count() // query_block + 1
    num_vector_blocks = vectors.count() // vector_block + 1
    blocked_queries = assign_vector_blocks(
        queries, "across", num_query_blocks, copies=1
    ).withColumn("down", explode_block_ids(num_vector_blocks))
    # A query returns at most k results, so keeping more than k duplicates of a row would only skew its block.
    blocked_vectors = assign_vector_blocks(
        vectors, "down", num_vector_blocks, copies=k
    ).withColumn("across", explode_block_ids(num_query_blocks))
    block_pairs = blocked_queries.groupBy("across", "down").cogroup(
        blocked_vectors.groupBy("across", "down")
    )
    candidates = block_pairs.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
