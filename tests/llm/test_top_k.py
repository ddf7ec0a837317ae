"""Test the dual-tree top-k search against brute-force scoring of all pairs."""

from operator import mul

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formcurve.llm import queries
from formcurve.llm.cover_tree import DualTreeSearch, build_tree, search_forest
from formcurve.llm.top_k import top_k_inner_products
from tests.llm.corpus import SAMPLE_DIR, create_df_with_conflicting_columns


def brute_force_top_k(
    query_vectors: dict[int, list], data: dict[int, list], k: int
) -> list[tuple]:
    results = []
    for query_id, query in sorted(query_vectors.items()):
        scores = [
            (-sum(map(mul, query, vector)), i)
            for i, vector in data.items()
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def search(points: np.ndarray, k: int, leaf_size: int) -> DualTreeSearch:
    ids = np.arange(len(points))
    trees = build_tree(ids[::5], points[::5], 1), build_tree(ids, points, leaf_size)
    tree_search = DualTreeSearch(*trees, k, exclude_own=True)
    data = dict(enumerate(points.tolist()))
    expected = brute_force_top_k({i: data[i] for i in ids[::5].tolist()}, data, k)
    actual = zip(*(column.tolist() for column in tree_search.run()))
    assert sorted(actual) == sorted(
        (query, i, score) for query, _, i, score in expected
    )
    return tree_search


@settings(deadline=None, max_examples=60)
@given(
    count=st.integers(1, 150),
    dimensions=st.integers(0, 5),
    extent=st.sampled_from([1, 3, 100, 10**9]),
    k=st.integers(1, 7),
)
def test_tree_search_matches_brute_force_including_ties(count, dimensions, extent, k):
    search(
        np.random.default_rng(count).integers(-extent, extent + 1, (count, dimensions)),
        k,
        2,
    )


def test_clusters_are_pruned():
    rng = np.random.default_rng(0)
    centres = np.repeat(rng.integers(-1000, 1000, (20, 16)), 50, axis=0)
    assert (
        search(centres + rng.integers(-9, 9, centres.shape), 5, 8).pairs_scored
        < 0.25 * 200_000
    )


def test_scores_from_earlier_trees_prune_later_ones():
    points = np.random.default_rng(0).integers(-500, 500, (2000, 3))
    ids = np.arange(2000)
    query_tree = build_tree(ids[::50], points[::50], 1)
    forest = [build_tree(ids[part::10], points[part::10], 4) for part in range(10)]
    forest_search = search_forest(query_tree, forest, 5, exclude_own=True)
    pairs_scored_independently = sum(
        search_forest(query_tree, [tree], 5, exclude_own=True).pairs_scored
        for tree in forest
    )
    data = dict(enumerate(points.tolist()))
    expected = brute_force_top_k({i: data[i] for i in range(0, 2000, 50)}, data, 5)
    actual = zip(*(column.tolist() for column in forest_search.found()))
    assert sorted(actual) == sorted(
        (query, i, score) for query, _, i, score in expected
    )
    assert forest_search.pairs_scored < 0.75 * pairs_scored_independently


def create_vectors_df(spark, rows, element_type):
    ids = [row[0] for row in rows]
    embeddings = [row[1] for row in rows]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(embeddings, pa.list_(element_type)),
    }
    return create_df_with_conflicting_columns(spark, columns)


@pytest.mark.parametrize("data_block", [60, 3])
@pytest.mark.parametrize("kind", [pa.int32(), pa.float32()])
def test_multiple_blocks_with_duplicate_and_invalid_rows(spark, kind, data_block):
    rng = np.random.default_rng(1)
    data = dict(
        enumerate([*rng.integers(-4, 5, (200, 6)).tolist(), *[[4] * 6] * 100, [9], []])
    )
    invalid_rows = [(400, None), (401, [9, None]), (None, [99] * 6)]
    if kind == pa.float32():
        invalid_rows += [
            (402, [float("nan")]),
            (403, [float("inf")]),
            (404, [float("-inf")]),
        ]
    vectors_df = create_vectors_df(
        spark, [*data.items(), (3, data[3]), *invalid_rows], kind
    )
    result_df = top_k_inner_products(
        vectors_df, vectors_df, 4, query_block=100, data_block=data_block
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(data, data, 4)


def test_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors_df, empty_df = (
        create_vectors_df(spark, rows, pa.int64())
        for rows in ([(1, [2]), (2, [-3])], [])
    )
    assert sorted(top_k_inner_products(vectors_df, vectors_df, 5).collect()) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert top_k_inner_products(vectors_df, empty_df, 5).collect() == []
    assert top_k_inner_products(empty_df, vectors_df, 5).collect() == []


def test_sample_matches_duckdb(spark):
    connection = duckdb.connect()
    connection.read_parquet(f"{SAMPLE_DIR}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(queries.NEAREST_VECTORS_SQL).fetchall()
    assert sorted(
        map(tuple, queries.nearest_vectors(spark, SAMPLE_DIR).collect())
    ) == sorted(expected)
