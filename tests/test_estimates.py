"""Tests for sketches and PageRank against exact results computed in pure Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit, when

from starmart.analytics import estimates, queries
from tests import brute_force
from tests.oracle import assert_same_rows, sql_records


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_users(spark, data_dir):
    users_by_date = defaultdict(list)
    for event in sql_records("typed_events", data_dir):
        if event["user_id"] is not None and event["event_time"]:
            users_by_date[event["event_time"].date()].append(event["user_id"])
    rows = queries.approx_active_users(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(day, len(ids)) for day, ids in users_by_date.items()],
    )
    for row in rows:
        for window_days in (1, 7, 30):
            days = (
                row["event_date"] - timedelta(offset) for offset in range(window_days)
            )
            exact_count = len({user for day in days for user in users_by_date[day]})
            assert abs(row[f"users_{window_days}d"] - exact_count) <= max(
                3, 0.05 * exact_count
            )


def test_order_value_quantiles(spark, data_dir):
    totals = defaultdict(list)
    for order in sql_records("located_orders", data_dir):
        if order["total"] is not None:
            totals[order["city"], order["order_month"]].append(order["total"])
    rows = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(group)) for key, group in totals.items()]
    )
    for city, month, n_orders, *quantiles in rows:
        values = sorted(totals[city, month])
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - probability * n_orders) <= 0.005 * n_orders + 1
                for rank in ranks
            )


def test_frequent_products(spark, data_dir):
    views_by_month = defaultdict(Counter)
    for event in sql_records("typed_events", data_dir):
        is_view = (
            event["event_name"] == "product_view" and event["productid"] is not None
        )
        if is_view and event["event_time"]:
            views_by_month[event["event_time"].date().replace(day=1)][
                event["productid"]
            ] += 1
    rows = queries.approx_frequent_products(spark, data_dir).collect()
    for month, product, month_views, estimate in rows:
        assert month_views == views_by_month[month].total()
        assert views_by_month[month][product] >= 0.004 * month_views
        assert abs(estimate - views_by_month[month][product]) <= 0.001 * month_views
    for month, counts in views_by_month.items():
        heavy_hitters = {
            product for product, n in counts.items() if n >= 0.005 * counts.total()
        }
        assert heavy_hitters <= {
            row["productid"] for row in rows if row["event_month"] == month
        }


def test_error_bounds_hold_when_cardinality_exceeds_sketch_size(spark):
    """Use 600,000 views by distinct users: "in" gets exactly 0.5%, "out" 0.39%, others one each."""
    bucket = col("id") % 10_000
    product_id = (
        when(bucket < 50, "in").when(bucket < 89, "out").otherwise(col("user_id"))
    )
    events_df = (
        spark.range(600_000, numPartitions=7)
        .withColumn("user_id", col("id").cast("string"))
        .withColumn("productid", product_id)
        .withColumn("event_name", lit("product_view"))
        .withColumn("event_time", lit("2024-01-05").cast("timestamp_ntz"))
    )
    (heavy_hitter,) = estimates.frequent_products(events_df).collect()
    assert (heavy_hitter["productid"], heavy_hitter["views"]) == (
        "in",
        pytest.approx(3000, abs=600),
    )
    (user_counts,) = estimates.active_users(
        estimates.daily_user_sketches(events_df)
    ).collect()
    assert user_counts["users_30d"] == pytest.approx(600_000, rel=0.05)


def test_navigation_rank(spark, data_dir):
    views = sorted(
        (event["user_id"], event["sessionid"], event["step"], event["productid"])
        for event in sql_records("session_events", data_dir)
        if event["event_name"] == "product_view" and event["productid"] is not None
    )
    transitions = Counter(
        (a[3], b[3]) for a, b in pairwise(views) if a[:2] == b[:2] and a[3] != b[3]
    )
    inbound_counts = Counter(target for _, target in transitions.elements())
    ranks = brute_force.page_rank(transitions, 20)
    expected = [
        (product, inbound_counts[product], rank) for product, rank in ranks.items()
    ]
    assert_same_rows(queries.product_navigation_rank(spark, data_dir), expected)
