"""Exact top-k maximum inner product search, using one KD-tree per shard.

Vectors are distributed evenly across shards. Each tree splits on the median of the widest
dimension and stores a tight bounding box per node, which gives an upper bound on the scores inside
it. Shards are searched in rounds of increasing size. Each round uses the k-th best score so far as
a threshold and prunes nodes that cannot beat it. Nodes that can only tie are compared by their
minimum ID, so large groups of identical vectors are pruned as well.
"""

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from starmart.llm.workers import prepare_workers
from starmart.sources.scratch import materialize

SHARD_ROWS = 16_384
LEAF_ROWS = 128
QUERY_BLOCK_ROWS = 4096

_WAVE_GROWTH = 16
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_NODE_SCHEMA = (
    "shard long, node long, low array<long>, high array<long>, first_id long, ids array<long>,"
    " points array<array<long>>"
)


def quantize(
    embeddings: DataFrame, scale: int, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return each ``vec_id`` with its ``vector`` quantized to integers as ``floor(scale * x)``.

    Drops rows with a null ID, a null vector, or a null or non-finite component.
    """
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    quantized = transform(vector, lambda x: floor(x.cast("double") * scale))
    valid_df = embeddings.filter(col(vec_id).isNotNull() & is_finite)
    return valid_df.select(
        col(vec_id).cast("long").alias("vec_id"), quantized.alias("vector")
    )


def build_index(
    vectors: DataFrame, shard_rows: int = SHARD_ROWS, leaf_rows: int = LEAF_ROWS
) -> DataFrame:
    """Build a KD-tree index of the quantized vectors as a table that can be stored and reused.

    There is one row per ``shard`` and ``node``, with its bounding box (``low``, ``high``) and
    minimum vector ID (``first_id``). Node 1 is the root, and node n has children 2n and 2n + 1.
    Only leaves have ``ids`` and ``points``.
    """
    prepare_workers(vectors.sparkSession)

    def build_shard(table: pa.Table) -> pa.Table:
        nodes = _build_tree(
            table["vec_id"].to_numpy(), _to_matrix(table["vector"]), leaf_rows
        )
        node_ids, lows, highs, min_ids, ids, points = zip(*nodes, strict=True)
        long_array_type = pa.list_(pa.int64())
        return pa.table(
            {
                "shard": pa.repeat(table["part"][0], len(node_ids)),
                "node": node_ids,
                "low": pa.array(lows, long_array_type),
                "high": pa.array(highs, long_array_type),
                "first_id": pa.array(min_ids, pa.int64()),
                "ids": pa.array(ids, long_array_type),
                "points": pa.array(points, pa.list_(long_array_type)),
            }
        )

    return (
        _assign_partitions(vectors, shard_rows)[0]
        .groupBy("part")
        .applyInArrow(build_shard, _NODE_SCHEMA)
    )


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` indexed vectors for each quantized query, or all if there are fewer.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, breaking ties by the smaller ID.
    Vectors with the query's own ID are excluded. Duplicate candidates are preserved, and queries
    with the same ID share one ranking. Shorter vectors are zero-padded. Scores are exact and
    clamped to the int64 range. Empty input returns no rows.
    """
    prepare_workers(index.sparkSession)
    index = materialize(index)
    n_shards = (index.select(F.max("shard")).first()[0] or 0) + 1
    queries, n_blocks = _assign_partitions(
        queries.toDF("query_id", "vector").distinct(), block_rows
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")

    def search_shard(nodes: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tree(nodes, block, k)

    top_df = index.sparkSession.range(0).select(
        *(col("id").alias(name) for name in ("query_id", "vec_id", "score", "rank"))
    )
    first_shard, last_shard = 0, 0
    while first_shard < n_shards:
        thresholds_df = top_df.filter(col("rank") == k).selectExpr(
            "query_id", "score AS floor", "vec_id AS floor_id"
        )
        shard_queries_df = queries.join(thresholds_df, "query_id", "left").withColumn(
            "shard", explode(sequence(lit(first_shard), lit(last_shard).cast("long")))
        )
        trees_df = index.filter(
            col("shard").between(first_shard, last_shard)
        ).withColumn("part", explode(sequence(lit(0), lit(n_blocks - 1).cast("long"))))
        matches_df = (
            trees_df.groupBy("shard", "part")
            .cogroup(shard_queries_df.groupBy("shard", "part"))
            .applyInArrow(search_shard, "query_id long, vec_id long, score long")
        )
        ranked_df = matches_df.union(top_df.drop("rank")).withColumn(
            "rank", row_number().over(rank_window)
        )
        top_df = materialize(ranked_df.filter(col("rank") <= k))
        first_shard = last_shard + 1
        last_shard = min((last_shard + 1) * _WAVE_GROWTH, n_shards - 1)
    return top_df.select("query_id", "rank", "vec_id", "score")


def _assign_partitions(
    rows: DataFrame, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the rows with a ``part`` column, balanced despite duplicates, and the partition count."""
    numbered_df = materialize(rows.withColumn("part", monotonically_increasing_id()))
    n_partitions = max(1, math.ceil(numbered_df.count() / rows_per_partition))
    return (
        numbered_df.withColumn("part", pmod(xxhash64("part"), n_partitions)),
        n_partitions,
    )


def _build_tree(
    ids: np.ndarray, points: np.ndarray, leaf_rows: int, node: int = 1
) -> Iterator[tuple]:
    low, high = points.min(axis=0), points.max(axis=0)
    if len(ids) <= leaf_rows:
        yield node, low, high, ids.min(), ids, list(points)
        return
    yield node, low, high, ids.min(), None, None
    middle = len(ids) // 2
    order = np.lexsort((ids, points[:, np.argmax(high.astype(float) - low)]))
    for child, indices in enumerate((order[:middle], order[middle:]), 2 * node):
        yield from _build_tree(ids[indices], points[indices], leaf_rows, child)


def _search_tree(nodes: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Return one shard's top-k candidates per query, excluding those below the query's threshold.

    All queries in the block share one best-first traversal. The node with the highest upper bound
    is expanded first, for the queries whose k-th best score it can still reach.
    """
    width = pc.max(pc.list_value_length(nodes["low"])).as_py()
    queries = _to_matrix(block["vector"], width)
    query_ids = block["query_id"].to_numpy()
    # A box's upper bound uses ``high`` for positive query components and ``low`` for negative ones.
    queries_by_sign = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
    corners = np.hstack([_to_matrix(nodes["high"]), _to_matrix(nodes["low"])])
    node_rows = {node: row for row, node in enumerate(nodes["node"].to_pylist())}
    min_ids = nodes["first_id"].to_pylist()
    kth_scores = block["floor"].fill_null(_LOWEST)
    kth_ids = block["floor_id"].fill_null(_HIGHEST)
    best = _TopKCandidates(kth_scores.to_numpy(), kth_ids.to_numpy(), k)
    frontier = []

    def push_node(node: int, active: np.ndarray) -> None:
        if node in node_rows and len(active):
            bounds = _products(queries_by_sign[active], corners[[node_rows[node]]])[
                :, 0
            ]
            priority = -int(bounds.max()), min_ids[node_rows[node]]
            heapq.heappush(frontier, (*priority, node, active, bounds))

    push_node(1, np.arange(len(queries)))
    while frontier:
        _, min_id, node, active, bounds = heapq.heappop(frontier)
        active, leaf = (
            active[best.admits(active, min_id, bounds)],
            nodes["ids"][node_rows[node]],
        )
        if leaf.is_valid and len(active):
            ids = leaf.values.to_numpy()
            points = (
                nodes["points"][node_rows[node]]
                .values.flatten()
                .to_numpy()
                .reshape(-1, width)
            )
            scores = _products(queries[active], points)
            rows, columns = np.nonzero(
                best.admits(active[:, None], ids, scores)
                & (ids != query_ids[active, None])
            )
            best.add(active[rows], ids[columns], scores[rows, columns])
        push_node(2 * node, active)
        push_node(2 * node + 1, active)
    query_idx, ids, scores = best.settle()
    return pa.table({"query_id": query_ids[query_idx], "vec_id": ids, "score": scores})


class _TopKCandidates:
    """Tracks the top-k candidates per query, using the k-th best score and ID as its threshold."""

    def __init__(self, kth_scores: np.ndarray, kth_ids: np.ndarray, k: int):
        self._floors = kth_scores.copy()
        self._floor_ids = kth_ids.copy()
        self._k = k
        self._found = [np.empty((3, 0), np.int64)]
        self._unsorted = 0

    def admits(
        self, query_idx: np.ndarray, ids: np.ndarray | int, scores: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that rank at or above their query's threshold."""
        kth_scores = self._floors[query_idx]
        return (scores > kth_scores) | (
            (scores == kth_scores) & (ids <= self._floor_ids[query_idx])
        )

    def add(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self._found.append(np.stack([query_idx, ids, scores]))
        self._unsorted += len(query_idx)
        if self._unsorted >= self._k * len(self._floors):
            self.settle()

    def settle(self) -> np.ndarray:
        """Keep each query's top k, update thresholds, and return query indices, IDs and scores."""
        candidates = np.hstack(self._found)
        candidates = candidates[
            :, np.lexsort((candidates[1], ~candidates[2], candidates[0]))
        ]
        query_idx, ids, scores = candidates
        ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) + 1
        is_kth = ranks == self._k
        self._floors[query_idx[is_kth]], self._floor_ids[query_idx[is_kth]] = (
            scores[is_kth],
            ids[is_kth],
        )
        self._found, self._unsorted = [candidates[:, ranks <= self._k]], 0
        return self._found[0]


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products in float64 when exact, otherwise with Python integers."""
    a, b = left.astype(float), right.astype(float)
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, _LOWEST, _HIGHEST
    ).astype(np.int64)


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: the maximum length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]
