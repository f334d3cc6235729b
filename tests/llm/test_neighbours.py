"""Test forest-based approximate nearest neighbour search against brute force."""

import numpy as np
import pytest

from airledger.llm import neighbours
from airledger.llm.forest import Forest
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns


def table(spark, rows: list[tuple]):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )


@pytest.mark.parametrize("spread", [0, 0.5], ids=["equal lengths", "unequal lengths"])
def test_recall_and_scores_against_brute_force(spark, spread):
    rng = np.random.default_rng(12)
    matrix = rng.standard_normal((4000, 24))
    matrix *= rng.lognormal(0, spread, (4000, 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    vectors = table(spark, list(enumerate(matrix.tolist())))
    index = neighbours.build_index(vectors, trees=8, leaf_size=16, shard_values=40_000)
    results = collect_sorted_rows(
        neighbours.search(index, vectors.where("vec_id % 20 = 0"), 10, block_size=120)
    )
    assert index.count() == 3

    query_ids, ranks, match_ids, scores = (
        np.array(column).reshape(200, 10) for column in zip(*results)
    )
    dot_products = matrix @ matrix.T
    np.fill_diagonal(dot_products, -np.inf)
    assert (ranks == np.arange(1, 11)).all() and (np.diff(scores) <= 0).all()
    assert scores == pytest.approx(dot_products[query_ids, match_ids], abs=1e-12)
    assert (scores >= np.sort(dot_products[::20])[:, -10, None] - 1e-12).mean() >= 0.93


def test_clustered_neighbours_are_found_in_first_few_leaves():
    rng = np.random.default_rng(13)
    matrix = np.repeat(rng.standard_normal((200, 32)), 20, axis=0)
    matrix += 0.05 * rng.standard_normal(matrix.shape)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    forest = Forest.grow(matrix, trees=6, leaf_size=32)
    assert set(range(20)) <= set(forest.candidates(matrix[0], leaves=10))
    assert len(forest.candidates(matrix[0], leaves=10**6)) == len(matrix)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [9.0, None],
        [9.0, float("nan")],
        [float("inf"), 9.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [9.0, 9.0]),
        (6, [9.0, 9.0, 9.0]),
        (7, [1.0, 1.0, 1.0]),
    ]
    rows += [(8, [2.0, 0.0]), (8, [2.0, 0.0]), (8, [3.0, 0.0]), (9, [1.0, -5.0])]
    vectors = table(spark, [*rows, *((n, [1.0, 0.0]) for n in range(500, 9, -1))])
    index = neighbours.build_index(vectors, shard_values=400)
    assert collect_sorted_rows(
        neighbours.search(index, vectors.where("vec_id <= 6 OR vec_id = 10"), 3)
    ) == [
        (6, 1, 7, 27.0),
        (10, 1, 8, 3.0),
        (10, 2, 9, 1.0),
        (10, 3, 11, 1.0),
    ]


def test_search_returns_no_rows_without_candidates_or_queries(spark):
    single_row_df = table(spark, [(0, [1.0])])
    empty_df = table(spark, [])
    for vectors, queries in [
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
    ]:
        assert neighbours.search(neighbours.build_index(vectors), queries, 5).isEmpty()


def test_index_is_downcast_only_when_lossless(spark):
    float32_values = (
        np.random.default_rng(14).standard_normal((100, 64), np.float32).astype(float)
    )
    sizes = []
    for matrix in (float32_values, float32_values + 1e-9, float32_values * 1e60):
        vectors = table(spark, list(enumerate(matrix.tolist())))
        index = neighbours.build_index(vectors, trees=1)
        [(_, _, match_id, score)] = collect_sorted_rows(
            neighbours.search(index, vectors.where("vec_id = 0"), 1)
        )
        assert score == pytest.approx(matrix[0] @ matrix[match_id], rel=1e-14)
        sizes.append(len(index.first()["content"]))
    assert sizes[0] < 0.6 * min(sizes[1:])
