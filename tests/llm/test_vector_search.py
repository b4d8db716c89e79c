"""Tests that vector approximation file (VA-file) search matches brute-force k-NN."""

import math

import numpy as np
import pytest

from staylens.llm.queries import nearest_embeddings
from staylens.llm.sql import NEAREST_EMBEDDINGS
from staylens.llm.vector_search import ApproximationFile
from staylens.session import create_local_df
from tests.support import assert_matches_sql, assert_rows_equal, data_dir


def brute_force_knn(vectors: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    neighbours = []
    for query_id, query in queries:
        scored = [
            (-sum(x * y for x, y in zip(query, v)), i)
            for i, v in vectors
            if i != query_id
        ]
        neighbours += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scored)[:k], 1)
        ]
    return neighbours


@pytest.mark.parametrize(
    ("cell_bits", "block_rows", "k"), [(1, 999, 5), (4, 40, 5), (8, 100, 999)]
)
def test_inner_product_search_handles_ties_duplicates_and_edge_cases(
    spark, cell_bits, block_rows, k
):
    random_vectors = np.random.default_rng(0).integers(-3, 4, (150, 6)).tolist()
    vectors = list(enumerate(random_vectors + [[3] * 6] * 70))
    vectors += [
        (-1, [0] * 6),
        (300, []),
        (301, [1, 2]),
        (302, [2] * 9),
        (303, [2**30 + 1] * 3),
    ]
    vectors.append(vectors[0])
    queries = [*vectors[::9], *vectors[-6:-1]]
    invalid_rows = [(400, None), (401, [1, None]), (None, [9] * 6), (402, [2**40])]
    schema = "vec_id long, embedding array<long>"
    vectors_df = create_local_df(spark, vectors + invalid_rows, schema)
    index = ApproximationFile.of(vectors_df, cell_bits, block_rows)
    result_df = index.search(create_local_df(spark, queries + invalid_rows, schema), k)
    assert_rows_equal(
        result_df, brute_force_knn(vectors, list(dict(queries).items()), k)
    )


def test_euclidean_search_on_float_vectors(spark):
    points = np.random.default_rng(1).normal(size=(300, 8))
    rows = [*enumerate(points.tolist()), (900, [math.nan] * 8), (901, [math.inf] * 8)]
    vectors_df = create_local_df(spark, rows, "vec_id int, embedding array<double>")
    index = ApproximationFile.of(vectors_df, cell_bits=3, block_rows=100)
    expected = []
    for query_id in range(10):
        distances = np.square(points - points[query_id]).sum(axis=1)
        nearest = enumerate(np.argsort(distances)[:4].tolist(), 1)
        expected += [
            (query_id, rank, vec_id, float(distances[vec_id]))
            for rank, vec_id in nearest
        ]
    result_df = index.search(
        vectors_df.filter("vec_id < 10"), 4, "euclidean", skip_own=False
    )
    assert_rows_equal(result_df, expected)
    assert index.search(vectors_df.limit(0), 4).count() == 0
    assert ApproximationFile.of(vectors_df.limit(0)).search(vectors_df, 4).count() == 0


def test_nearest_embeddings_matches_sql_on_sample_data(spark):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(
        nearest_embeddings(spark, input_dir), input_dir, NEAREST_EMBEDDINGS
    )
