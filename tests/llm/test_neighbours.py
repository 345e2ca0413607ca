import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from dewline.llm import neighbours
from dewline.llm.neighbours import nearest_neighbours
from tests.helpers import row_multiset, create_df, explain_plan
from tests.llm.corpora import with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def inner_product(left: list[float], right: list[float]) -> float:
    total = 0.0
    for a, b in zip(left, right, strict=True):
        total += a * b
    return total


def brute_force(queries: list[tuple], corpus: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (-inner_product(query, v), i)
            for i, v in corpus
            if i != query_id and len(v) == len(query)
        ]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


@pytest.mark.parametrize("block_values", [64, 1000, 1 << 19])
def test_neighbours_match_brute_force_for_any_block_size(spark, block_values):
    """Cover widely varying norms, a dominant component, duplicates and differences below int8 resolution."""
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(600, 8)) * rng.lognormal(size=(600, 1))
    vectors[:100, 0] *= 1000
    vectors[100:200] = vectors[100]
    vectors[200:300] = vectors[200] + rng.normal(size=(100, 8)) * 1e-9
    rows = list(zip(rng.permutation(600).tolist(), vectors.tolist(), strict=True))
    corpus = create_df(spark, VECTOR_SCHEMA, rows)
    neighbours_df = nearest_neighbours(
        corpus.filter(col("vec_id") % 20 == 0), corpus, 7, block_values
    )
    assert row_multiset(neighbours_df) == row_multiset(
        brute_force([row for row in rows if row[0] % 20 == 0], rows, 7)
    )
    assert "Cartesian" not in explain_plan(
        neighbours_df
    ) and "Broadcast" not in explain_plan(neighbours_df)


def test_bounds_prune_nearly_all_pairs():
    vectors = np.random.default_rng(8).normal(size=(5000, 64))
    corpus = neighbours._quantise(np.arange(5000), vectors)
    queries = neighbours._quantise(np.arange(50), vectors[:50])
    assert corpus.codes.dtype == np.int8
    candidate_mask = neighbours._find_candidate_pairs(
        queries, corpus._replace(codes=corpus.codes.astype(np.float32)), 20
    )
    assert 20 <= candidate_mask.sum(axis=1).min() and candidate_mask.mean() < 0.01


def test_ignores_invalid_vectors_and_keeps_duplicate_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        *[(2, [2.0, 1.0])] * 2,
        (3, [-1.0, 1e-300]),
        (4, [1.0]),
        (5, [3.0]),
        (6, [1.0] * 3),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors = with_clashing_columns(create_df(spark, VECTOR_SCHEMA, rows))
    assert row_multiset(nearest_neighbours(vectors, vectors, 20)) == row_multiset(
        brute_force(valid_rows, valid_rows, 20)
    )


def test_handles_dimensions_too_large_for_float32_accumulation(spark):
    rows = list(
        enumerate((1 + np.random.default_rng(9).random((30, 3000)) / 100).tolist())
    )
    vectors = create_df(spark, VECTOR_SCHEMA, rows)
    assert row_multiset(
        nearest_neighbours(vectors.filter("vec_id < 3"), vectors, 4)
    ) == row_multiset(brute_force(rows[:3], rows, 4))


def test_empty_queries_or_empty_corpus(spark):
    empty_df = create_df(spark, VECTOR_SCHEMA, [])
    non_empty_df = create_df(spark, VECTOR_SCHEMA, [(1, [1.0])])
    assert nearest_neighbours(empty_df, non_empty_df, 3).collect() == []
    assert nearest_neighbours(non_empty_df, empty_df, 3).collect() == []
