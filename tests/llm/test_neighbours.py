from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from panelmill.llm import blocks
from panelmill.llm.neighbour_graph import build_graph
from panelmill.llm.neighbour_search import exact_neighbours, nearest_neighbours
from panelmill.llm.queries import embedding_neighbours
from panelmill.sources.literals import create_literal_table
from panelmill.sources.scratch import materialize
from tests.llm.corpora import read_sample_rows
from tests.support import to_multiset, data_folder, record_plans

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def validate_and_compute_recall(
    results: list, vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> float:
    """Validate each query's ranks, ordering and exact scores, then return recall@k against brute-force search."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows_by_query, hits = defaultdict(list), 0
    for row in sorted(results):
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == sorted(query_ids)
    for query_id, rows in rows_by_query.items():
        assert [row["rank"] for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        dot_products = [np.dot(vectors[query_id], vectors[row.vec_id]) for row in rows]
        assert [row.score for row in rows] == pytest.approx(dot_products, abs=1e-12)
        nearest_ids = [
            vec_id
            for vec_id in ids[
                np.lexsort((ids, -(matrix * vectors[query_id]).sum(axis=1)))
            ]
            if vec_id != query_id
        ]
        hits += len(set(nearest_ids[:k]) & {row.vec_id for row in rows})
    return hits / (k * len(query_ids))


def test_recall_with_clusters_varying_norms_and_duplicate_vectors(large_scale):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(8, 12))[rng.integers(8, size=1500)] * 2 + rng.normal(
        size=(1500, 12)
    )
    points *= rng.uniform(0.5, 1.5, size=(1500, 1))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_literal_table(large_scale, vectors.items(), VECTOR_SCHEMA)
    graph_df = build_graph(vectors_df, degree=12)
    queries_df = vectors_df.filter("vec_id % 25 = 0")
    approx_results = nearest_neighbours(graph_df, queries_df, k=10, beam=11).collect()
    assert (
        validate_and_compute_recall(
            approx_results, vectors, list(range(0, 1500, 25)), 10
        )
        >= 0.95
    )
    exact_results = exact_neighbours(graph_df, queries_df.toArrow(), 10).collect()
    assert (
        validate_and_compute_recall(
            exact_results, vectors, list(range(0, 1500, 25)), 10
        )
        == 1
    )


def test_nn_descent_finds_most_true_neighbours(spark):
    points = np.random.default_rng(1).normal(size=(2000, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    nodes = build_graph(
        create_literal_table(spark, enumerate(points.tolist()), VECTOR_SCHEMA),
        degree=10,
    ).collect()
    nearest_ids = np.argsort(-points @ points.T, axis=1)[:, 1:11]
    assert len(nodes) == 2000
    assert (
        np.mean(
            [
                np.isin(nearest_ids[node.vec_id], node.neighbours).mean()
                for node in nodes
            ]
        )
        > 0.95
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (-3, [2.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 4),
    ]
    vectors_df = create_literal_table(spark, rows, VECTOR_SCHEMA).withColumns(
        {name: lit("mine") for name in ("block", "neighbours")}
    )
    queries_df = create_literal_table(
        spark, [(99, [-1.0, 0.5, 7.0]), (1, [1.0, 0.0]), (4, None)], VECTOR_SCHEMA
    )
    assert to_multiset(
        nearest_neighbours(build_graph(vectors_df), queries_df)
    ) == to_multiset(
        [
            (1, 1, -3, 2.0),
            (1, 2, 2, 2.0),
            (99, 1, 1, -1.0),
            (99, 2, 2, -1.5),
            (99, 3, -3, -2.0),
        ]
    )


def test_empty_graph_or_queries_return_no_neighbours(spark):
    empty_df = create_literal_table(spark, [], VECTOR_SCHEMA)
    single_df = create_literal_table(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert nearest_neighbours(build_graph(empty_df), single_df).collect() == []
    graph_df = build_graph(single_df)
    assert (
        nearest_neighbours(graph_df, empty_df).collect()
        == nearest_neighbours(graph_df, single_df).collect()
        == []
    )


def test_nn_descent_passes_do_not_shuffle_vectors(spark, monkeypatch):
    points = np.random.default_rng(2).normal(size=(600, 8))
    vectors_df = create_literal_table(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    plans = []
    record_plans(monkeypatch, spark, lambda _: plans)

    def count_plans_with_embeddings(num_passes: int) -> int:
        plans.clear()
        graph_df = build_graph(
            vectors_df, degree=4, min_change=0, max_passes=num_passes
        )
        assert (
            graph_df.filter(
                "size(neighbours) >= 4 AND NOT array_contains(neighbours, vec_id)"
            ).count()
            == 600
        )
        return sum("embedding" in plan for plan in plans)

    assert count_plans_with_embeddings(2) == count_plans_with_embeddings(1)


def test_materialization_count_is_independent_of_search_path_length(spark, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        blocks,
        "materialize",
        lambda df, label: materialized.append(label) or materialize(df, label),
    )

    def count_materializations(num_nodes: int) -> int:
        # Each node links to the next, which is nearer to the query, and to an id that is not in the graph.
        chain = [
            (7 * node, [node + 1.0], [7 * node + 7, -1]) for node in range(num_nodes)
        ]
        graph_df = create_literal_table(
            spark, chain, f"{VECTOR_SCHEMA}, neighbours array<bigint>"
        )
        materialized.clear()
        neighbours_df = nearest_neighbours(
            graph_df, graph_df.filter("vec_id = 0"), k=1, beam=2
        )
        assert to_multiset(neighbours_df) == to_multiset(
            [(0, 1, 7 * num_nodes - 7, num_nodes)]
        )
        return len(materialized)

    assert count_materializations(600) == count_materializations(3)


def test_query_meets_recall_target(spark):
    vectors = dict(read_sample_rows("sf0.1", "embeddings", "vec_id", "embedding"))
    neighbours_df = embedding_neighbours(spark, data_folder("sf0.1"))
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        validate_and_compute_recall(
            neighbours_df.collect(),
            vectors,
            [vec_id for vec_id in vectors if vec_id % 20 == 0],
            20,
        )
        >= 0.95
    )
