import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from renewlens.llm import search
from renewlens.llm.search import quantize, top_inner_products
from tests.llm.corpus import make_documents_df
from tests.support import make_df, collect_tuples

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, data, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(results)


def run_search(spark, queries, data, k, **options):
    input_dfs = (
        make_documents_df(spark, rows, VECTOR_SCHEMA) for rows in (queries, data)
    )
    return sorted(collect_tuples(top_inner_products(*input_dfs, k, **options)))


def generate_clustered_vectors(num_rows: int):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 6))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = (
        centroids[rng.integers(12, size=num_rows)] + rng.normal(size=(num_rows, 6)) * 8
    )
    return list(enumerate(points.astype(int).tolist()))


def test_clustered_data_is_pruned_without_losing_matches(spark, monkeypatch):
    counts_by_side, original_deal = {}, search._deal

    def record_counts(df, own_part, other_part):
        counts_by_side[own_part] = df.count(), df.select("group").distinct().count()
        return original_deal(df, own_part, other_part)

    monkeypatch.setattr(search, "_deal", record_counts)
    data = generate_clustered_vectors(900)
    actual = run_search(
        spark, data[::5], data, 4, pivots=40, query_block=16, data_block=64
    )
    assert actual == brute_force_top_k(data[::5], data, 4)
    num_replicas, num_groups = counts_by_side["data_part"]
    assert num_groups > 8 and num_replicas < 0.4 * num_groups * len(data)


def test_handles_ties_skew_and_mixed_dimensions(spark):
    rng = np.random.default_rng(2)
    vectors = [*rng.integers(-3, 4, (200, 4)).tolist(), *[[3, 3, 0, 1]] * 100]
    data = list(enumerate([*vectors, [0, 0, 0, 0], [], [9], [40, -7, 1, 0, 5]]))
    queries = data[::10] + data[-4:]
    actual = run_search(
        spark, queries * 2, data + data[:3], 5, query_block=8, data_block=32
    )
    assert actual == brute_force_top_k(dict(queries).items(), data + data[:3], 5)


def test_scores_beyond_double_precision_are_exact(spark):
    data = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3])]
    invalid_rows = [(4, None), (5, [1, None]), (None, [1, 1]), (6, [2**40, 0])]
    assert run_search(
        spark, data + invalid_rows, data + invalid_rows, 5
    ) == brute_force_top_k(data, data, 5)


@pytest.mark.parametrize("data", [[], [(1, [1, 2])]])
def test_returns_no_rows_without_candidates(spark, data):
    assert run_search(spark, [(1, [1, 2])], data, 3) == []


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = make_df(
        spark, "v array<float>", [([0.5, -0.001, None, math.nan, -math.inf],), (None,)]
    )
    assert collect_tuples(df.select(quantize(F.col("v")))) == [
        ([128, -1, None, None, None],),
        (None,),
    ]
