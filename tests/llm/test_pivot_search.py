"""Tests that pivot-table top-k search matches brute-force scoring of all pairs."""

import math
from importlib.resources import files

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.pivot_search import (
    MAX_BLOCK_COMPONENTS,
    PivotTable,
    block_counts,
    top_k,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows


def make_embeddings_df(spark, rows):
    columns = {
        "vec_id": [row[0] for row in rows],
        "embedding": [row[1] for row in rows],
    }
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    return spark.createDataFrame(pa.table(columns, schema))


def brute_force_top_k(
    vectors: np.ndarray, query_id: int, k: int
) -> list[tuple[int, int]]:
    scores = [
        (i, score)
        for i, score in enumerate((vectors @ vectors[query_id]).tolist())
        if i != query_id
    ]
    return sorted(scores, key=lambda pair: (-pair[1], pair[0]))[:k]


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 999),
    st.integers(1, 4),
    st.sampled_from([1, 3, 300, 10**9]),
    st.integers(1, 80),
)
def test_early_termination_matches_brute_force_including_ties(
    seed, dimensions, max_abs_value, k
):
    vectors = np.random.default_rng(seed).integers(
        -max_abs_value, max_abs_value + 1, (400, dimensions)
    )
    ids, scores, _ = PivotTable(np.arange(400), vectors, 8).search(vectors[7], k, 7)
    assert list(zip(ids, scores)) == brute_force_top_k(vectors, 7, k)


def test_search_prunes_most_vectors_in_clustered_block():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 64))[rng.integers(0, 30, 4000)] + rng.normal(
        0, 0.1, (4000, 64)
    )
    vectors = np.floor(
        256 * points / np.linalg.norm(points, axis=1, keepdims=True)
    ).astype(np.int64)
    table = PivotTable(np.arange(4000), vectors, 32)
    for query_id in range(20):
        ids, scores, n_scored = table.search(vectors[query_id], 5, query_id)
        assert (
            list(zip(ids, scores)) == brute_force_top_k(vectors, query_id, 5)
            and n_scored < 500
        )


def test_small_blocks_match_brute_force(spark):
    vectors = np.random.default_rng(1).integers(-3, 4, (120, 3))
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, list(enumerate((vectors / 256).tolist())))
    expected = [
        (q, rank, *neighbour)
        for q in range(120)
        for rank, neighbour in enumerate(brute_force_top_k(vectors, q, 4), 1)
    ]
    assert_rows(top_k(df, df, 4, block_rows=25), expected)


@pytest.mark.parametrize("block_rows", [25, 8192])
def test_duplicate_ids_are_returned_once_with_max_score(spark, block_rows):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 10, (300, 3))
    ids = rng.integers(0, 40, 300)
    ids[::3] = 7
    scores, expected = vectors @ vectors.T, []
    for query_id in set(ids.tolist()):
        ranked = sorted(
            (-int(scores[ids == query_id][:, ids == vec_id].max()), int(vec_id))
            for vec_id in set(ids) - {query_id}
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:5], 1)
        ]
    df = make_embeddings_df(spark, list(zip(ids.tolist(), (vectors / 256).tolist())))
    assert_rows(top_k(df, df, block_rows=block_rows), expected)


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
        )
        expected = connection.execute(
            files("tallyhouse.llm").joinpath("nearest_vectors.sql").read_text()
        ).fetchall()
    assert expected
    assert_rows(queries.nearest_vectors(spark, sample_dir), expected)


def test_edge_case_rows(spark):
    duplicate_id_rows = [
        (1, [1.5, -0.5]),
        (1, [1.5, -0.5]),
        (2, [0.0, 0.0]),
        (2, [2.0, 1.0]),
    ]
    valid_rows = [*duplicate_id_rows, (3, [3.0]), (4, []), (5, [1.0] * 5000)]
    invalid_rows = [
        (None, [9.0]),
        (6, None),
        (7, [9.0, None]),
        (8, [math.nan]),
        (9, [math.inf]),
        (10, [4e9]),
        (11, [1e30]),
    ]
    df = with_conflicting_columns(make_embeddings_df(spark, valid_rows + invalid_rows))
    result = top_k(df.filter("vec_id = 1 or vec_id > 5"), df, scale=1)
    assert_rows(result, [(1, 1, 3, 3), (1, 2, 2, 1), (1, 3, 4, 0), (1, 4, 5, 0)])


def test_empty_inputs_and_single_vector(spark):
    empty_df = make_embeddings_df(spark, [])
    single_df = make_embeddings_df(spark, [(1, [1.0])])
    assert (
        top_k(empty_df, single_df).collect()
        == top_k(single_df, empty_df).collect()
        == top_k(single_df, single_df).collect()
        == []
    )
    assert_rows(top_k(single_df, single_df, exclude_self=False), [(1, 1, 1, 256 * 256)])


def test_block_counts_scale_with_row_counts_and_dimensions():
    assert block_counts(0, 0, 1, 200, 8192) == (1, 1)
    assert block_counts(1000, 50_000, 64, 200, 8192) == (1, 7)
    assert block_counts(60_000, 3_000_000, 64, 200, 8192) == (2, 100)
    assert (
        block_counts(2**20, 2**30, 4096, 200, 8192)[1]
        == 2**30 * 4096 // MAX_BLOCK_COMPONENTS
    )
    assert block_counts(2, 3, 2 * MAX_BLOCK_COMPONENTS, 200, 8192) == (2, 3)
