import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_df, with_conflicting_columns
from waybill.llm import top_k

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, vectors, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in vectors
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def search(queries, vectors, k, **block_sizes):
    input_dfs = (
        with_conflicting_columns(make_df(rows, VECTORS_SCHEMA), "id", "score", "rank")
        for rows in (queries, vectors)
    )
    return sorted(map(tuple, top_k.top_k(*input_dfs, k, **block_sizes).collect()))


@pytest.mark.parametrize("blocks", [{}, {"query_block": 7, "vector_block": 40}])
def test_top_k_matches_brute_force_with_ties_and_duplicates(blocks):
    rng = random.Random(3)
    vectors = [
        (i * 3 - 99, [1, -2, 0] if i % 3 == 0 else [rng.randint(-3, 3) for _ in "xyz"])
        for i in range(200)
    ]
    queries = [*vectors[::10], (1000, [0, 0, 0])]
    assert search(queries, vectors, 5, **blocks) == brute_force_top_k(
        queries, vectors, 5
    )


@pytest.mark.parametrize("seed", range(40))
def test_early_termination_matches_brute_force_for_single_query(seed):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-2, 3, (60, 2))
    query = rng.integers(-2, 3, (1, 2))
    _, ids, _ = top_k.SortedLists(np.arange(60), vectors.astype(float)).top_k(
        np.array([7]), query.astype(float), 4
    )
    assert sorted(ids) == sorted(
        row[2]
        for row in brute_force_top_k([(7, query[0])], list(enumerate(vectors)), 4)
    )


def test_threshold_prunes_most_vectors_in_low_dimensions():
    index = top_k.SortedLists(
        np.arange(20_000),
        np.rint(np.random.default_rng(0).normal(size=(20_000, 3)) * 100),
    )
    index.top_k(np.array([-1]), np.array([[5.0, -3.0, 1.0]]), 10)
    assert index.scores_computed < 2000


def test_duplicate_ids_and_rows_do_not_skew_blocks():
    vectors = [
        *((i, [i % 7, 1]) for i in range(600)),
        *((-1, [i % 9, -i]) for i in range(600)),
        *[(-2, [9, 9])] * 600,
    ]
    assigned_df = top_k.assign_vector_blocks(
        make_df(vectors, "id bigint, vector array<bigint>"), "block", 12, copies=5
    )
    assert assigned_df.groupBy("block").count().agg(F.max("count")).first()[0] < 150
    queries = [(3, [1, 1]), (-2, [1, 1]), (4, [1, -1]), (5, [0, 0])]
    assert search(queries, vectors, 5, vector_block=150) == brute_force_top_k(
        queries, vectors, 5
    )


def test_top_k_handles_edge_case_rows():
    valid_rows = [
        (1, [2**31 + 1, 1]),
        (2, [2**31 + 1]),
        (3, [2**31 + 1, 1, 9]),
        (4, []),
        (5, [-1, 0]),
        (5, [-1, 0]),
    ]
    invalid_rows = [(6, None), (7, [1, None]), (None, [1, 1])]
    assert search(
        [valid_rows[0], *valid_rows[:4], *invalid_rows], valid_rows + invalid_rows, 20
    ) == brute_force_top_k(valid_rows[:4], valid_rows, 20)
    assert search([(1, [2**62])], [(2, [2**62]), (3, [-(2**62)])], 2) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 3, -(2**63)),
    ]
    assert (
        search([], valid_rows, 3)
        == search(valid_rows, [], 3)
        == search(valid_rows[:1], valid_rows[:1], 3)
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors():
    rows = [([0.5, -0.001],), ([math.nan],), ([-math.inf],), ([1.0, None],), (None,)]
    quantized = make_df(rows, "v array<float>").select(top_k.quantize(F.col("v"), 64))
    assert [row[0] for row in quantized.collect()] == [[32, -1], None, None, None, None]
