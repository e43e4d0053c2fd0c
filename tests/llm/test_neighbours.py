"""Tests for approximate nearest neighbour search against a brute-force baseline."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from flightlens.llm import queries
from flightlens.llm.forest import Forest
from flightlens.llm.neighbours import (
    build_index,
    estimate_candidates_for_recall,
    nearest_neighbours,
    search,
)
from tests.llm.support import SCHEMAS, read_parquet_rows, with_conflicting_columns


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), SCHEMAS["embeddings"]).coalesce(3)


def validate_and_compute_recall(result_df, vectors: np.ndarray, k: int) -> float:
    """Validate scores and ranking, then return recall@k. Expects one query for each ID divisible by 20."""
    rows_by_query, hits = defaultdict(list), 0
    for row in sorted(result_df.collect()):
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == list(range(0, len(vectors), 20))
    for query_id, rows in rows_by_query.items():
        scores = np.einsum(
            "nd,d->n", vectors.astype(float), vectors[query_id].astype(float)
        )
        scores[query_id] = -np.inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(rows_by_query))


def test_nearest_leaves_yields_all_leaves_starting_with_assigned_ones():
    vectors = np.random.default_rng(0).normal(size=(400, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = Forest.grow(vectors[1:], longest=1.0, trees=3, depth=4, seed=0)
    leaf_order = list(forest.nearest_leaves(vectors[0]))
    assert leaf_order[:3] == list(forest.leaves_of(vectors[:1])[0])
    assert sorted(leaf_order) == list(range(48))


def test_clustered_vectors_with_varying_norms_need_few_candidates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(100, 24))[rng.integers(100, size=8000)] + rng.normal(
        0, 0.1, (8000, 24)
    )
    vectors = (
        vectors
        * rng.uniform(0.8, 1, (8000, 1))
        / np.linalg.norm(vectors, axis=1)[:, None]
    ).astype("f4")
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, leaf_size=32)
    query_df = embeddings_df.filter(col("vec_id") % 20 == 0)
    num_candidates = estimate_candidates_for_recall(index, query_df, 10)
    assert index.leaf_sizes.sum() == 8 * 8000 and num_candidates < 1600
    assert (
        validate_and_compute_recall(
            search(index, query_df, 10, num_candidates), vectors, 10
        )
        >= 0.9
    )


def test_handles_heavily_duplicated_vector(spark):
    vectors = np.random.default_rng(2).normal(size=(7000, 6)).astype("f4")
    vectors[::3] = 9
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter(col("vec_id") % 20 == 0), 5
    )
    assert validate_and_compute_recall(result_df, vectors, 5) >= 0.9
    assert [
        row.vec_id for row in result_df.filter("query_id = 0").orderBy("rank").collect()
    ] == [3, 6, 9, 12, 15]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (2, [2.0, 0.0]),
        (1, [2.0]),
        (3, [-1.0, 0.0]),
        (4, [0.0, 0.5]),
    ]
    rows += [(4, [0.0, 3.0]), (None, [9.0, 9.0]), *enumerate(invalid_vectors, 20)]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(spark, rows)
    ).withColumns({"vector": lit(1), "leaves": lit(1)})
    result_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id = 0 or vec_id >= 20 or vec_id is null"),
        20,
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 4, 6.0),
        (0, 2, 1, 2.0),
        (0, 3, 2, 2.0),
        (0, 4, 3, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_neighbours(spark, rows):
    assert (
        nearest_neighbours(
            create_embeddings_df(spark, rows),
            create_embeddings_df(spark, [(0, [1.0])]),
            20,
        ).collect()
        == []
    )


def test_query_meets_target_recall(spark, large_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_parquet_rows(large_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert (
        validate_and_compute_recall(
            queries.embedding_neighbours(spark, large_dir), vectors, 20
        )
        >= 0.9
    )
