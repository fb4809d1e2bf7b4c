"""Tests for KD-tree vector search against a brute-force baseline."""

import random

import pyarrow as pa
import pytest

from starmart.llm import queries, vector_search
from starmart.operators.frames import create_local_df
from tests.oracle import assert_matches_sql, assert_same_rows

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    vectors: list[tuple], query_vectors: list[tuple], k: int
) -> list[tuple]:
    def clamped_dot(left: list, right: list) -> int:
        return max(-(2**63), min(sum(x * y for x, y in zip(left, right)), 2**63 - 1))

    rows = []
    for query_id, query in query_vectors:
        ranked = sorted(
            (-clamped_dot(query, vector), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return rows


@pytest.fixture
def scored(monkeypatch) -> list[int]:
    """Record how many vectors or bounding box corners each in-process `_products` call scores."""
    counts = []
    original_products = vector_search._products
    monkeypatch.setattr(
        vector_search,
        "_products",
        lambda a, b: counts.append(len(b)) or original_products(a, b),
    )
    return counts


def test_nearest_vectors_match_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, corpus_dir), "nearest_vectors", corpus_dir
    )


@pytest.mark.parametrize(
    "spread", [2, 1000, 3 * 10**9], ids=["ties", "plain", "overflowing"]
)
def test_top_k_matches_brute_force_across_shards_and_blocks(spark, spread):
    rng = random.Random(spread)
    vectors = [
        (vec_id, [rng.randint(-spread, spread) for _ in range(3)])
        for vec_id in range(400)
    ]
    vectors += [(400, []), (410, [spread]), (420, [1, 2, 3, 4, 5])] + [
        (421, [1, 1, 0])
    ] * 150
    query_vectors = [(vec_id, vector) for vec_id, vector in vectors if vec_id % 10 == 0]
    index_df = vector_search.build_index(
        create_local_df(spark, vectors, SCHEMA), 25, leaf_rows=4
    )
    result_df = vector_search.top_k(
        index_df, create_local_df(spark, query_vectors * 2, SCHEMA), k=7, block_rows=16
    )
    assert_same_rows(result_df, brute_force_top_k(vectors, query_vectors, 7))


def test_top_k_with_fewer_than_k_candidates(spark):
    vectors_df = create_local_df(spark, [(0, [1]), (1, [-2])], SCHEMA)
    index_df = vector_search.build_index(vectors_df)
    assert_same_rows(
        vector_search.top_k(index_df, vectors_df), [(0, 1, 1, -2), (1, 1, 0, -2)]
    )
    assert vector_search.top_k(index_df, vectors_df.limit(0)).isEmpty()
    assert vector_search.top_k(index_df.limit(0), vectors_df).isEmpty()


def test_bounding_boxes_are_tight_and_score_threshold_prunes_most_nodes(spark, scored):
    grid_df = create_local_df(
        spark, [(n, [n % 32, n // 32]) for n in range(1024)], SCHEMA
    )
    nodes = vector_search.build_index(grid_df, leaf_rows=16).toArrow()
    leaves = [node for node in nodes.to_pylist() if node["ids"]]
    assert [len(leaf["ids"]) for leaf in leaves] == [16] * 64
    assert all(leaf["high"] == [*map(max, zip(*leaf["points"]))] for leaf in leaves)

    query_block = pa.table(
        {"query_id": [-1], "vector": [[1, 1]], "floor": [61], "floor_id": [2000]}
    )
    assert vector_search._search_tree(nodes, query_block, 5)["score"].to_pylist() == [
        62,
        61,
        61,
    ]
    assert sum(scored) < 40


def test_duplicate_vectors_do_not_cause_full_scan(spark, scored):
    ids = random.Random(0).sample(range(4096), 4096)
    duplicates_df = create_local_df(spark, [(vec_id, [3, 4]) for vec_id in ids], SCHEMA)
    nodes = vector_search.build_index(duplicates_df, leaf_rows=16).toArrow()
    nulls = pa.nulls(1, pa.int64())
    query_block = pa.table(
        {"query_id": [1], "vector": [[3, 4]], "floor": nulls, "floor_id": nulls}
    )
    assert vector_search._search_tree(nodes, query_block, 3)["vec_id"].to_pylist() == [
        0,
        2,
        3,
    ]
    assert sum(scored) < 64
