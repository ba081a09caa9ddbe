"""Test pivot-table search against brute-force scoring of all candidates."""

import math
import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from ledgerhound.llm.pivot_search import PivotTable, quantize, search, top_k
from tests.comparing import assert_same_rows
from tests.llm.corpora import table, with_clashing_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("block_rows", [16, 4096])
def test_handles_ties_duplicates_and_ragged_vectors_at_any_block_size(
    spark, block_rows
):
    rng = random.Random(1)
    lengths = rng.choices([0, 2, 3, 3], k=200)
    rows = [
        (vec_id, [rng.randint(-3, 3) * (1 + vec_id % 3) for _ in range(length)])
        for vec_id, length in enumerate(lengths)
    ]
    rows += [(vec_id, [5, 5, 5]) for vec_id in range(200, 300)] + rows[:3]
    invalid_rows = [(None, [9, 9, 9]), (310, None), (320, [9, None, 9])]
    vectors_df = with_clashing_columns(table(spark, VECTOR_SCHEMA, rows + invalid_rows))
    actual_df = top_k(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        k=4,
        pivots=5,
        block_rows=block_rows,
    )
    assert_same_rows(actual_df, reference_top_k(rows[:300:10], rows, 4))


def test_prunes_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-1000, 1000, (20, 16))
    vectors = centroids[np.arange(4000) % 20] + rng.integers(-20, 20, (4000, 16))
    distances = np.linalg.norm(vectors - centroids[:, None], axis=2)
    pivot_table = PivotTable(
        np.arange(4000), vectors, (vectors**2).sum(axis=1), distances
    )
    for i in range(0, 4000, 401):
        ids, _, n_evaluated = search(pivot_table, vectors[i], distances[:, i], 5)
        assert (
            ids.tolist()
            == np.argsort(-vectors @ vectors[i], kind="stable")[:5].tolist()
        )
        assert n_evaluated < 400


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    embeddings = [[0.5, -0.001, 0.0039], [], None, [1.0, None], [math.nan], [-math.inf]]
    quantized_df = (
        table(spark, "embeddings", enumerate(embeddings))
        .orderBy("vec_id")
        .select(quantize(col("embedding")))
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [128, -1, 0],
        [],
        None,
        None,
        None,
        None,
    ]


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = table(spark, VECTOR_SCHEMA, [(1, [2]), (2, [-3])])
    empty_df = table(spark, VECTOR_SCHEMA, [])
    assert_same_rows(top_k(vectors_df, vectors_df), [(1, 1, 2, -6), (2, 1, 1, -6)])
    assert (
        top_k(vectors_df, empty_df).collect()
        == top_k(empty_df, vectors_df).collect()
        == []
    )


def test_large_scores_are_exact_and_overflow_raises(spark):
    vectors_df = table(
        spark, VECTOR_SCHEMA, [(1, [2**61 + 1]), (2, [2**61 + 2]), (3, [3])]
    )
    assert_same_rows(
        top_k(vectors_df.filter("vec_id = 3"), vectors_df, k=1),
        [(3, 1, 2, 3 * 2**61 + 6)],
    )
    with pytest.raises(PythonException, match="64 bits"):
        top_k(vectors_df, vectors_df).collect()
