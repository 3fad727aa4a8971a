"""Test the proximity graph and sharded nearest-neighbour search against brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest

from ordermart.llm import queries
from ordermart.llm.neighbours import GraphSettings, build_index, search_index
from ordermart.llm.proximity_graph import NO_NODE, robust_prune
from ordermart.operators.frames import create_small_df
from tests.llm.support import read_sample_rows, with_clashing_columns
from tests.support import collect_rows, collect_tuples


def embeddings(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, list(rows), "vec_id long, embedding array<float>")
    )


def recall(results: list[dict], vectors: np.ndarray, k: int) -> float:
    """Validate result ranks and scores and return recall@k, with every 20th vector as a query."""
    by_query = defaultdict(list)
    for row in sorted(results, key=lambda row: (-row["score"], row["vec_id"])):
        by_query[row["query_id"]].append(row)
    assert sorted(by_query) == list(range(0, len(vectors), 20))
    hits = 0
    for query_id, rows in by_query.items():
        dot_products = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        dot_products[query_id] = -np.inf
        assert [row["rank"] for row in rows] == list(range(1, k + 1))
        assert [row["score"] for row in rows] == [
            dot_products[row["vec_id"]] for row in rows
        ]
        hits += len(
            {row["vec_id"] for row in rows}
            & set(np.argsort(-dot_products, kind="stable")[:k])
        )
    return hits / (k * len(by_query))


@pytest.mark.parametrize(
    "alpha, edges", [(1.0, [1, 4]), (1.2, [1, 4, 3]), (2.5, [1, 2, 4])]
)
def test_pruning_prefers_diverse_edges_then_relaxes_by_alpha(alpha, edges):
    points = np.array([[0], [1], [2], [10], [-3]], np.float32)
    (selected,) = robust_prune(
        points, np.array([0]), np.array([[3, NO_NODE, 2, 1, 4]]), 3, alpha
    )
    assert selected[selected != NO_NODE].tolist() == edges


@pytest.mark.parametrize("kind", ["unequal norms", "copies"])
def test_recall_across_multiple_shards_and_blocks(spark, kind):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(4000, 32))
    if kind == "copies":
        vectors[::3] = vectors[0]
        vectors[1::9] = vectors[1] + 0.05 * vectors[2::9]
    else:
        vectors *= rng.lognormal(0, 0.5, (len(vectors), 1))
    vectors = vectors.astype(np.float32).astype(float)
    df = embeddings(spark, enumerate(vectors.tolist()))
    settings = GraphSettings(shard_rows=1500, block_rows=120)
    index = build_index(df, settings)
    assert collect_tuples(
        index.selectExpr("sum(size(ids))", "count(DISTINCT shard)")
    ) == [(4000, 3)]
    results = search_index(index, df.where("vec_id % 20 = 0"), 20, settings)
    assert recall(collect_rows(results), vectors, 20) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (3, [2, 0]),
        (2, [2, 5]),
        (4, [-(2.0**100), 2.0**-100]),
    ]
    rows += [(5, None), (6, []), (7, [0, 0]), (8, [1, None]), (9, [1, math.nan])]
    rows += [(10, [-math.inf, 1]), (None, [9, 9]), (11, [1, 1, 1])]
    df = embeddings(spark, rows)
    results = search_index(build_index(df), df.where("vec_id = 1 OR vec_id > 4"), k=20)
    assert collect_tuples(results) == [
        (1, 1, 2, 2),
        (1, 2, 3, 2),
        (1, 3, 4, -(2.0**100)),
    ]


def test_empty_index_or_query_set_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert collect_rows(search_index(build_index(empty_df), single_row_df, k=3)) == []
    assert collect_rows(search_index(build_index(single_row_df), empty_df, k=3)) == []


def test_nearest_embeddings_query_has_high_recall(spark, data_dirs):
    rows = sorted(
        read_sample_rows(data_dirs["sf0.1"], "embeddings"),
        key=lambda row: row["vec_id"],
    )
    results = collect_rows(queries.nearest_embeddings(spark, data_dirs["sf0.1"]))
    assert recall(results, np.array([row["embedding"] for row in rows]), 20) >= 0.97
