"""Test the top-k threshold algorithm against brute-force scoring of all pairs."""

import math
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from ledgerwash.llm import jobs
from ledgerwash.llm.threshold_search import SortedLists, quantize, top_k_search
from tests.support import assert_rows

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(query_ids, vectors, k):
    for query_id in query_ids:
        scores = (
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_threshold_top_k_matches_brute_force(spark, shop):
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]]
        for row in shop["embeddings"]
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    assert_rows(
        jobs.threshold_top_k(spark, shop.folder),
        brute_force_top_k(query_ids, vectors, 5),
    )


@settings(deadline=None, database=None)
@given(
    arrays(np.int64, (30, 3), elements=st.integers(-3, 3)),
    st.integers(1, 40),
    st.integers(1, 4),
)
def test_early_termination_preserves_tie_breaking(vectors, k, query_count):
    ids, scores = SortedLists(np.arange(30), vectors).top_k(vectors[:query_count], k)
    all_scores = vectors[:query_count] @ vectors.T
    assert (
        ids.tolist() == np.argsort(-all_scores, axis=1, kind="stable")[:, :k].tolist()
    )
    assert scores.tolist() == np.take_along_axis(all_scores, ids, axis=1).tolist()


def test_prunes_most_vectors_when_upper_bound_drops_quickly():
    vectors = np.random.default_rng(0).normal(0, 1000, (20_000, 3)).astype(np.int64)
    index = SortedLists(np.arange(len(vectors)), vectors)
    index.top_k(vectors[:10], 5)
    assert index.scored < 0.2 * 10 * len(vectors)

    restored_index = SortedLists.from_bytes(index.to_bytes())
    restored_index.top_k(
        vectors[:10], 5, floors=2.0 * (vectors[:10] @ vectors.T).max(axis=1)
    )
    assert restored_index.scored < index.scored / 50


@pytest.mark.parametrize("k", [3, 100])
def test_handles_ties_duplicates_and_edge_cases_across_shards_and_blocks(spark, k):
    rng = Random(0)
    vectors = {n: [rng.randint(-2, 2) for _ in range(3)] for n in range(-5, 40)}
    vectors |= {40: [], 41: [0, 0, 0], 42: [1], 43: [1, 1, 1, 9]}
    vectors |= {44: [2**30 + 1] * 2, 45: [2**30 + 3]}
    invalid_rows = [(50, None), (51, [1, None, 1]), (None, [1, 1, 1])]
    rows = [*vectors.items(), *invalid_rows, (1, vectors[1]), (43, [0]), (2, None)]
    conflicting_columns = {"score": lit(""), "shard": lit("")}
    df = spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns)
    result_df = top_k_search(df, df, k, shard_vectors=7, block_queries=20)
    assert_rows(result_df, brute_force_top_k(vectors, vectors, k))


def test_quantize_maps_non_finite_components_to_null(spark):
    edge_case_vector = lit(
        [-0.001, 0.5, math.nan, math.inf, -math.inf, 3e38, None]
    ).cast("array<float>")
    assert spark.range(1).select(quantize(edge_case_vector, 256)).first()[0] == [
        -1,
        128,
        *[None] * 5,
    ]


def test_large_vectors_are_scored_exactly_even_if_other_scores_overflow(spark):
    large_value = 256 * 2 * 10**7
    vectors = {0: [256, 0], 1: [large_value, 0], 2: [256, 256], 50: [0, large_value]}
    vectors |= {4: [0, 0, 2**62 + 1, 2**62], 5: [0, 0, 2**40, -(2**40)]}
    vectors |= {3: [-(2**63), -(2**63)], 6: [], 7: [0, 0, 1], 8: [0, 0, 0, -1]}
    df = spark.createDataFrame(vectors.items(), SCHEMA)
    result_df = top_k_search(df, df, 5, shard_vectors=3)
    assert_rows(result_df, brute_force_top_k(vectors, vectors, 5))


@pytest.mark.parametrize("other", [2**40, -(2**40)])
def test_raises_when_returned_score_overflows(spark, other):
    df = spark.createDataFrame([(0, [2**40]), (1, [other])], SCHEMA)
    with pytest.raises(PySparkException, match="does not fit in 64 bits"):
        top_k_search(df, df, 1).collect()


def test_quantize_raises_when_finite_component_overflows(spark):
    with pytest.raises(PySparkException, match="does not fit in 64 bits"):
        spark.range(1).select(quantize(lit([1.0, 3e38]), 256)).collect()


def test_returns_no_rows_when_either_input_is_empty(spark):
    single_row_df, empty_df = (
        spark.createDataFrame(rows, SCHEMA) for rows in ([(1, [1])], [])
    )
    assert (
        top_k_search(single_row_df, empty_df, 5).isEmpty()
        and top_k_search(empty_df, single_row_df, 5).isEmpty()
    )
    assert_rows(
        top_k_search(single_row_df, single_row_df, 5, skip_own_id=False), [(1, 1, 1, 1)]
    )
