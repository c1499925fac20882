import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from stationcast.llm import queries
from stationcast.llm.pivot_search import (
    Block,
    build_index,
    quantize,
    search_block,
    search_top_k,
)
from stationcast.sources.tables import create_small_dataframe


def make_vectors(spark, rows):
    df = create_small_dataframe(spark, rows, "vec_id bigint, vector array<bigint>")
    return df.withColumns(dict.fromkeys(["distances", "cell", "score"], F.lit("clash")))


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'")
        expected = conn.sql(queries.NEAREST_VECTORS_SQL).fetchall()
    assert sorted(queries.nearest_vectors(spark, sample_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("reach", [3, 10**9])
def test_multi_block_search_matches_brute_force_with_ties_or_large_values(spark, reach):
    vectors = dict(
        enumerate(np.random.default_rng(0).integers(-reach, reach, (400, 3)).tolist())
    )
    vectors_df = make_vectors(spark, vectors.items())
    neighbors = search_top_k(
        build_index(vectors_df, n_pivots=6), vectors_df, k=7, block_values=900
    ).collect()
    assert sorted(neighbors) == list(brute_force_top_k(vectors, vectors, 7))


def test_bounds_prune_most_candidates_in_low_dimensions(spark):
    vectors = np.random.default_rng(1).integers(-1000, 1000, (3000, 3)).tolist()
    rows = build_index(make_vectors(spark, enumerate(vectors))).rows.toArrow()
    neighbors, n_scored = search_block(
        Block(rows, 3), Block(rows.slice(0, 50), 3), 5, skip_own_id=True
    )
    assert len(neighbors) == 250 and n_scored < 0.05 * 50 * 3000


def test_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, -0.01]),
        (1, [0.5]),
        (2, []),
        (3, [0.5, 0.0, 9.0]),
        (3, [0.5, 0.0, 9.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (8, [1e30]),
        (None, [1.0]),
    ]
    embeddings_df = create_small_dataframe(
        spark, valid_rows + invalid_rows, "vec_id bigint, embedding array<float>"
    )
    vectors_df = embeddings_df.select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    index = build_index(vectors_df)
    empty_df = make_vectors(spark, [])
    expected = brute_force_top_k(
        {0: [64, -1], 1: [32], 2: [], 3: [32, 0, 576]}, range(4), 20
    )
    assert sorted(search_top_k(index, vectors_df, 20).collect()) == list(expected)
    higher_dim_df = make_vectors(spark, [(3, [0, 0, 1, 5, 5])])
    assert search_top_k(index, higher_dim_df, 1, skip_own_id=False).collect() == [
        (3, 1, 3, 576)
    ]
    assert (
        search_top_k(index, empty_df, 3).collect()
        == search_top_k(build_index(empty_df), vectors_df, 3).collect()
        == []
    )
