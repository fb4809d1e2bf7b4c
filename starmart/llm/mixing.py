"""Mix data sources to target weights using subset-sum budget fitting.

Each source is repeated for as many full epochs as its target allows. To fill the remainder, its
documents are counted by exact length, a bounded knapsack sets a quota per length, and a seeded hash
selects the documents. Planning shuffles only lengths and hashes, and the plan is joined back to the
documents as one cutoff per source and length.
"""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from starmart.llm.columns import pack, unpack
from starmart.llm.workers import prepare_workers
from starmart.operators.frames import null_safe_join
from starmart.operators.ordering import with_row_number, with_running_total
from starmart.operators.skew import lookup
from starmart.sources.scratch import materialize

# Portion of the budget reserved for the knapsack solver. Its DP table is about twice this size.
EXACT_BUDGET = 2**16

_LENGTH_GROUP_KEY = ["source", "size"]


def cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = materialize(docs.select(col(source).alias("source")).distinct())
    numbered = with_row_number(sources, [asc_nulls_last("source")], "number")
    index = ((col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", get(lit([*map(float, cycle)]), index).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget_ratio: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add each row's number of ``copies`` in the mix, plus its ``source_size`` and ``target``.

    The budget, ``budget_ratio`` times the total ``size``, is allocated according to ``weights``,
    which has one row per ``source``. Each target is capped at ``max_epochs`` times ``source_size``,
    and the excess is redistributed to the other sources. Copy counts within a source differ by at
    most one.

    A null source is treated as a regular source, sources without a weight get no budget, and null
    sizes count as 0. Rows with duplicate or null ids are still sampled individually. The result is
    deterministic for a given seed on any cluster. The three new columns overwrite existing columns
    of the same name. Empty input produces empty output. ``size`` is evaluated twice, so materialize
    it first if it is expensive.
    """
    packed = pack(
        docs,
        source=col(source),
        size=coalesce(size.cast("long"), lit(0)),
        draw=xxhash64(lit(seed), doc_id),
    )
    hash_counts = materialize(
        packed.groupBy(*_LENGTH_GROUP_KEY, "draw").agg(F.count("*").alias("tied"))
    )
    length_counts = materialize(
        hash_counts.groupBy(*_LENGTH_GROUP_KEY).agg(F.sum("tied").alias("documents"))
    )
    targets = source_targets(length_counts, weights, budget_ratio, max_epochs)
    cutoffs = materialize(
        _cutoffs(hash_counts, materialize(_quotas(length_counts, targets, seed)))
    )

    joined = lookup(packed, cutoffs, _LENGTH_GROUP_KEY).withColumn("place", lit(1))
    needs_tiebreak = col("tied_quota").between(1, col("tied") - 1)
    if not cutoffs.filter(needs_tiebreak).isEmpty():
        # A cutoff splits rows with the same hash. Only those rows need a row number as tiebreaker.
        is_cutoff_tie = needs_tiebreak & (col("draw") == col("cutoff"))
        ties = joined.filter(is_cutoff_tie).withColumn(
            "row", monotonically_increasing_id()
        )
        numbered = with_running_total(
            materialize(ties), _LENGTH_GROUP_KEY, ["row"], lit(1), "place"
        )
        joined = joined.filter(~is_cutoff_tie).unionByName(numbered.drop("row"))

    is_sampled = (col("draw") < col("cutoff")) | (
        (col("draw") == col("cutoff")) & (col("place") <= col("tied_quota"))
    )
    return unpack(
        joined,
        {
            "source_size": col("source_size"),
            "target": col("target"),
            "copies": col("epochs") + is_sampled.cast("int"),
        },
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row from ``mix_sources`` ``copies`` times and drop the planning columns."""
    repeated = mixed.withColumn("copies", explode(array_repeat(lit(0), col("copies"))))
    return repeated.drop("source_size", "target", "copies")


def source_targets(
    length_counts: DataFrame, weights: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, target and number of full ``epochs``.

    Excess budget is redistributed until no target exceeds its cap.
    """
    sizes = length_counts.groupBy("source").agg(
        F.sum(col("size") * col("documents")).alias("source_size")
    )
    sources = materialize(
        null_safe_join(sizes, weights.select("source", "weight"), ["source"], "left")
    )
    weight = coalesce("weight", lit(0.0))
    limit = col("source_size") * float(max_epochs)
    is_capped, prev_capped_count = lit(False), -1
    while True:
        total_size, capped_count, capped_size, uncapped_weight = sources.select(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, limit).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        remaining_budget = (
            budget_ratio * total_size - capped_size if uncapped_weight else 0.0
        )
        allocation = weight * remaining_budget / (uncapped_weight or 1)
        if capped_count <= prev_capped_count or not uncapped_weight:
            break
        is_capped = allocation > limit
        prev_capped_count = capped_count
    target = when(is_capped, limit).otherwise(least(allocation, limit))
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0)).cast("int")
    return sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents to select per length so the total is closest to ``budget``.

    All but ``EXACT_BUDGET`` is allocated in descending length order, in proportion to the counts,
    to preserve the source's length distribution. The knapsack solver fills the remainder.
    """
    rng = random.Random(seed)
    quotas = np.zeros_like(counts)
    remaining_size = int(lengths @ counts)
    for index in np.argsort(-lengths):
        length = int(lengths[index])
        count = int(counts[index])
        bulk_budget = budget - EXACT_BUDGET
        if bulk_budget <= 0 or not length:
            break
        proportional_quota = int(count * bulk_budget / remaining_size + rng.random())
        remaining_size -= length * count
        min_quota = -((remaining_size - bulk_budget) // length)
        quotas[index] = min(max(proportional_quota, min_quota), count, budget // length)
        budget -= length * int(quotas[index])
    return quotas + bounded_knapsack(lengths, counts - quotas, budget, rng)


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: random.Random
) -> np.ndarray:
    """Return the counts whose total length is closest to ``budget``; ties go to the smaller total.

    Uses binary splitting: documents of each length are bundled in powers of two, so any count can
    be formed from a subset of bundles. The DP table records which bundle first reached each sum.
    """
    limit = min(2 * budget, int(lengths @ counts))
    bundles = []
    for index in np.flatnonzero(lengths):
        remaining = min(int(counts[index]), limit // int(lengths[index]))
        bundle_size = 1
        while remaining:
            bundles.append((index, min(bundle_size, remaining)))
            remaining = remaining - min(bundle_size, remaining)
            bundle_size = 2 * bundle_size
    rng.shuffle(bundles)

    is_reachable = np.zeros(limit + 1, bool)
    reached_by = np.zeros(limit + 1, np.int32)
    is_reachable[0] = True
    for bundle_index, (index, bundle_size) in enumerate(bundles):
        if is_reachable[min(budget, limit)]:
            break
        weight = lengths[index] * bundle_size
        sums = np.flatnonzero(is_reachable[:-weight] & ~is_reachable[weight:]) + weight
        is_reachable[sums], reached_by[sums] = True, bundle_index

    sums = np.flatnonzero(is_reachable)
    quotas = np.zeros_like(counts)
    total = sums[np.argmin(np.abs(sums - budget))]
    while total:
        index, bundle_size = bundles[reached_by[total]]
        quotas[index] += bundle_size
        total -= lengths[index] * bundle_size
    return quotas


def _quotas(length_counts: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Compute the ``quota`` of documents that get an extra copy, per source and length.

    Each task receives a source's distinct lengths, so its input is bounded by that source's maximum
    document length.
    """
    prepare_workers(length_counts.sparkSession)

    def fit_source(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        (source,) = table.slice(0, 1).to_pylist()
        budget = max(
            0, round(source["target"] - source["epochs"] * source["source_size"])
        )
        quotas = fit_budget(
            table["size"].to_numpy(), table["documents"].to_numpy(), budget, seed
        )
        return table.append_column("quota", pa.array(quotas))

    joined = null_safe_join(length_counts, targets, ["source"])
    schema = StructType([*joined.schema]).add("quota", "long").toNullable()
    return joined.groupBy("source").applyInArrow(fit_source, schema)


def _cutoffs(hash_counts: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the cutoff hash per source and length, and how many rows with that hash to select."""
    ranked = with_running_total(
        hash_counts, _LENGTH_GROUP_KEY, ["draw"], col("tied"), "last"
    )
    preceding_count = col("last") - col("tied")
    return (
        lookup(ranked, quotas, _LENGTH_GROUP_KEY)
        .filter(greatest("quota", lit(1)).between(preceding_count + 1, col("last")))
        .withColumns(
            {"cutoff": col("draw"), "tied_quota": col("quota") - preceding_count}
        )
        .select(
            *_LENGTH_GROUP_KEY,
            "cutoff",
            "tied",
            "tied_quota",
            "source_size",
            "target",
            "epochs"
        )
    )
