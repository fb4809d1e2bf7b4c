"""Test source targets, the knapsack solver and document sampling against brute force."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from starmart.llm import mixing, queries
from starmart.operators.frames import create_local_df
from tests.llm.corpus import split_words
from tests.oracle import assert_same_rows


def redistribute_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        rate = (1.5 * sizes.total() - sum(targets.values())) / max(
            sum(weights.values()), 1
        )
        capped = [
            source for source in weights if rate * weights[source] > 2 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        targets |= {source: 2.0 * sizes[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def min_target_error(sizes: list[int], target: int) -> int:
    """Return the smallest error from the target using full epochs plus a subset of documents."""
    sum_bitset = 1
    for size in sizes:
        sum_bitset |= sum_bitset << size
    remainder = target % max(sum(sizes), 1)
    return min(
        abs(total - remainder)
        for total, bit in enumerate(f"{sum_bitset:b}"[::-1])
        if bit == "1"
    )


def test_minimizes_target_error_for_each_source(spark, corpus_dir, records):
    doc_sizes = [
        (record["doc_id"], len(split_words(record["text"])), record["source"])
        for record in records
    ]
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    targets = redistribute_targets(source_sizes)

    mixed_df = queries.source_mix(spark, corpus_dir)
    expected = [
        (doc_id, size, source_sizes[source], targets[source], source)
        for doc_id, size, source in doc_sizes
    ]
    assert_same_rows(mixed_df.drop("taken"), expected)
    for row in mixed_df.collect():
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_sizes[row["source"]] += row["taken"]
    for source, target in targets.items():
        lengths = [size for _, size, doc_source in doc_sizes if doc_source == source]
        assert abs(sampled_sizes[source] - round(target)) == min_target_error(
            lengths, round(target)
        )


def test_small_budget_yields_closest_subset_sum():
    rng = random.Random(3)
    for seed in range(300):
        lengths = np.array(rng.sample(range(60), 4))
        counts, budget = np.array(rng.choices(range(1, 6), k=4)), rng.randrange(500)
        selected_counts = mixing.fit_budget(lengths, counts, budget, seed)
        subset_sums = (
            np.array(list(product(*(range(count + 1) for count in counts)))) @ lengths
        )
        assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
        assert (
            abs(selected_counts @ lengths - budget)
            == np.abs(subset_sums - budget).min()
        )


@pytest.mark.parametrize("share", [0.01, 0.4, 0.999])
def test_large_budget_is_met_exactly_and_preserves_length_distribution(share):
    lengths = np.arange(20, 5000, 7)
    counts = 10**11 // lengths**2
    budget = int(share * (lengths @ counts))
    selected_counts = mixing.fit_budget(lengths, counts, budget, seed=0)
    assert selected_counts @ lengths == budget and (selected_counts <= counts).all()
    assert selected_counts.sum() / counts.sum() == pytest.approx(share, rel=0.01)


def test_selects_very_large_document_when_budget_requires_it():
    lengths = np.array([100, 6_000_000])
    counts = np.array([40_000, 1])
    for seed in range(10):
        assert list(mixing.fit_budget(lengths, counts, 7_000_000, seed)) == [10_000, 1]


def test_identical_rows_are_sampled_individually(spark, either_size):
    rows = [(None, "a", 10)] * 40 + [(1, "unweighted", 400), (2, "a", None)]
    docs = create_local_df(spark, rows, "doc_id long, source string, length long")
    weights_df = create_local_df(
        spark, [("a", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    mixed_df = mixing.mix_sources(docs, weights_df, col("length"), budget_ratio=0.125)
    assert_same_rows(
        mixing.repeat_copies(mixed_df).dropna(subset="length"), [(None, "a", 10)] * 10
    )


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = spark.range(300).selectExpr(
        "id AS doc_id", "'a' AS source", "5 + id % 3 AS length"
    )
    weights_df = mixing.cyclic_weights(docs, (1,))

    def sample_ids(df, seed: int) -> set[int]:
        mixed_df = mixing.mix_sources(df, weights_df, col("length"), 0.5, seed=seed)
        return {row["doc_id"] for row in mixed_df.filter("copies = 1").collect()}

    assert (
        sample_ids(docs, 1) == sample_ids(docs.repartition(5), 1) != sample_ids(docs, 2)
    )
