"""Test DataFrame operators against brute-force Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, desc, pmod, when

from starmart import session
from starmart.operators import graphs, ordering, skew
from starmart.operators.frames import create_local_df
from starmart.operators.itemsets import frequent_itemsets
from tests.brute_force import page_rank
from tests.oracle import assert_same_rows


@pytest.fixture
def keyed_rows() -> list[tuple]:
    """Return skewed (key, position, value) rows: a third share a hot key, many have a null key."""
    rng = random.Random(1)
    positions = [-(2**63), 2**63 - 1, *rng.sample(range(10_000), 598)]
    keys = [rng.choice(["hot", None, f"k{rng.randrange(80)}"]) for _ in positions]
    return [
        (key, pos, rng.choice([None] * 40 + [pos])) for key, pos in zip(keys, positions)
    ]


@pytest.fixture
def keyed(spark, keyed_rows):
    return create_local_df(spark, keyed_rows, "key string, position long, value long")


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_independent_of_partitioning(
    either_size, keyed, keyed_rows, partitions
):
    numbered_df = ordering.with_row_number(
        keyed.repartition(partitions), ["position"], "number"
    )
    sorted_rows = sorted(keyed_rows, key=lambda row: row[1])
    assert_same_rows(
        numbered_df, [(*row, number) for number, row in enumerate(sorted_rows, start=1)]
    )


def test_running_totals_span_range_partitions(either_size, keyed, keyed_rows):
    expected, totals = [], Counter()
    for key, position, value in sorted(keyed_rows, key=lambda row: row[1]):
        totals[key] += position % 5
        expected.append((key, position, value, totals[key]))
    increment = pmod("position", 5)
    actual_df = ordering.with_running_total(
        keyed, ["key"], ["position"], increment, "total"
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("column", ["position", "value"])
def test_preceding_values_span_range_partitions(either_size, keyed, keyed_rows, column):
    expected, last_value_by_key = [], {}
    for row in sorted(keyed_rows, key=lambda row: row[1]):
        expected.append((*row, last_value_by_key.get(row[0])))
        if (value := row[keyed.columns.index(column)]) is not None:
            last_value_by_key[row[0]] = value
    actual_df = ordering.with_preceding_value(
        keyed, ["key"], ["position"], col(column), "preceding"
    )
    assert_same_rows(actual_df, expected)


def test_detects_hot_keys_by_sampling(spark, configure):
    configure({session.HOT_KEY_ROWS_CONF: "5000"})
    df = spark.range(60_000).withColumn("key", when(col("id") > 20_000, col("id")))
    assert_same_rows(skew.find_hot_keys(df, ["key"]), [(None,)])
    assert skew.find_hot_keys(df, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_handles_hot_null_and_unmatched_keys(
    spark, either_size, keyed, keyed_rows, how
):
    labels = {None: "nobody"} | {
        f"k{number}": f"label {number}" for number in range(40)
    }
    dimension_df = create_local_df(spark, labels.items(), "key string, label string")
    retained_rows = [row for row in keyed_rows if how == "left" or row[0] in labels]
    expected = [(*row, labels.get(row[0])) for row in retained_rows]
    assert_same_rows(skew.lookup(keyed, dimension_df, ["key"], how), expected)


def test_broadcast_threshold_uses_bytes_not_row_count(spark, configure):
    configure({session.BROADCAST_BYTES_CONF: "1000"})
    assert skew.fits_broadcast(create_local_df(spark, [["a"]] * 20, "text string"))
    assert not skew.fits_broadcast(
        create_local_df(spark, [["a" * 1000]], "text string")
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark, either_size):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(120, 180)),
        (200, 200),
    ]
    components_df = graphs.connected_components(
        create_local_df(spark, edges * 2, "a int, b int")
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 120) for node in range(121, 180)
    ]
    assert_same_rows(components_df, expected)


def test_page_rank_handles_dangling_and_unreachable_nodes(spark, either_size):
    weights = {
        ("a", "b"): 3,
        ("a", "c"): 1,
        ("b", "a"): 1,
        ("d", "a"): 2,
        ("b", "e"): 5,
    }
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_local_df(spark, rows, "source string, target string, weight long")
    assert_same_rows(graphs.page_rank(edges_df, 3), page_rank(weights, 3).items())


def test_frequent_itemsets_match_brute_force_counts(spark, either_size):
    rng = random.Random(3)
    sampled_baskets = (rng.sample("abcdefghij", rng.randrange(7)) for _ in range(90))
    baskets = Counter(tuple(sorted(basket)) for basket in sampled_baskets)
    support_counts = defaultdict(int)
    for basket, frequency in baskets.items():
        for size in range(1, 5):
            for items in combinations(basket, size):
                support_counts[items] += frequency
    expected = [
        (list(items), count, sorted(support_counts[(item,)] for item in items))
        for items, count in support_counts.items()
        if len(items) > 1 and count >= 4
    ]
    rows = [(basket_id, *basket) for basket_id, basket in enumerate(baskets.items())]
    baskets_df = create_local_df(
        spark, rows, "basket_id int, items array<string>, baskets long"
    )
    assert_same_rows(frequent_itemsets(baskets_df, 4, 4), expected)


def test_global_running_total_spans_range_partitions(spark, either_size):
    order_by = [desc("id")]
    increment = col("id") * 10**9
    totals_df = ordering.with_global_running_total(
        spark.range(500), order_by, increment, "total"
    )
    assert_same_rows(totals_df, [(n, sum(range(n, 500)) * 10**9) for n in range(500)])
