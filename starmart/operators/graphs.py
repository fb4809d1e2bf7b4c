"""Graph algorithms over edge tables. Each iteration is materialized to truncate the lineage."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
)

from starmart.operators.skew import fits_broadcast, lookup
from starmart.session import get_hot_key_threshold
from starmart.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest reachable node.

    ``edges`` must have two columns. The smallest node of each component has no output row. This
    alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converge in a few iterations even on long paths.
    """
    endpoint_cols = edges.columns
    links = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("smaller")
    )
    while True:
        links = materialize(links.filter(col("node") != col("smaller")).distinct())
        num_unconverged, max_degree = _measure_convergence(links)
        if not num_unconverged:
            return links.withColumnRenamed("smaller", "component")
        has_hot_key = max_degree >= get_hot_key_threshold(links.sparkSession)
        # Large-star: replace each edge's smaller endpoint with that endpoint's parent, if any.
        links = _with_parent(links, "smaller", has_hot_key).select(
            "node", coalesce("parent", "smaller").alias("smaller")
        )
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        links = _with_parent(materialize(links), "node", has_hot_key).select(
            explode(array("node", "smaller")).alias("node"),
            col("parent").alias("smaller"),
        )


def _measure_convergence(links: DataFrame) -> tuple[int, int]:
    """Return the number of unconverged nodes (non-roots with degree > 1) and the maximum degree."""
    out_degree = count_if(col("end") == 0)
    degrees = (
        links.select(posexplode(array("node", "smaller")).alias("end", "node"))
        .groupBy("node")
        .agg(out_degree.alias("down"), count("*").alias("degree"))
    )
    is_unconverged = (col("down") > 0) & (col("degree") > 1)
    return degrees.select(count_if(is_unconverged), F.max("degree")).first()


def _with_parent(links: DataFrame, endpoint_col: str, has_hot_key: bool) -> DataFrame:
    """Add the ``parent`` of ``endpoint_col``: the minimum of its smaller neighbours, or null."""
    parents = links.groupBy("node").agg(F.min("smaller")).toDF(endpoint_col, "parent")
    if has_hot_key:
        return lookup(links, materialize(parents), [endpoint_col], "left")
    return links.join(parents, endpoint_col, "left")


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Run PageRank for a fixed number of iterations and return each ``node`` with its ``rank``.

    ``edges`` has one row per ``source`` and ``target``, with a positive ``weight``, and is read
    several times. The rank of dangling nodes is redistributed uniformly, and ranks sum to 1.
    """
    out_weights = materialize(
        edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    )
    transitions = lookup(edges, out_weights, ["source"]).select(
        "source", "target", (damping * col("weight") / col("outgoing")).alias("share")
    )
    # Add zero-weight self-loops so nodes without incoming edges appear in every iteration.
    transitions = materialize(
        transitions.union(out_weights.select("source", "source", lit(0.0)))
    )
    nodes = materialize(transitions.select(col("target").alias("node")).distinct())
    num_nodes = max(nodes.count(), 1)
    ranks = nodes.withColumn("rank", lit(1 / num_nodes))
    # The ranks table has a constant size. If it is too large to broadcast, both sides of the join
    # are plain table scans, so adaptive query execution can split skewed partitions.
    can_broadcast = fits_broadcast(ranks)
    for _ in range(iterations):
        observation = Observation()
        contributions = materialize(
            transitions.join(
                broadcast(ranks) if can_broadcast else ranks,
                col("source") == col("node"),
            )
            .groupBy(col("target").alias("node"))
            .agg(F.sum(col("rank") * col("share")).alias("received"))
            .observe(observation, F.sum("received").alias("total"))
        )
        # Uniformly redistribute the rank lost to damping and dangling nodes.
        base_rank = (1 - (observation.get["total"] or 0)) / num_nodes
        ranks = contributions.select(
            "node", (col("received") + base_rank).alias("rank")
        )
    return ranks
