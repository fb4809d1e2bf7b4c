"""Test every query that has a SQL equivalent against its reference SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from starmart.plain_sql import has_sql
from starmart.registry import get_all_queries
from tests.oracle import assert_matches_sql, assert_same_rows

QUERIES = {name: query for name, query in get_all_queries().items() if has_sql(name)}

ORDERED_QUERIES = {
    "revenue_daily",
    "revenue_by_area",
    "order_status_ratio",
    "event_funnel",
    "reviews_summary",
    "top_restaurants",
    "latest_orders",
    "latest_daily_revenue",
    "top_areas",
    "latest_distance_items",
    "latest_event_counts",
    "restaurant_leaderboard",
}

# Queries whose plan depends on table size or key skew.
SIZE_DEPENDENT = (
    "dim_customer",
    "dim_time",
    "fact_app_events",
    "fact_reviews_numbered",
    "orders_base",
    "order_change_log",
    "orders_append_with_quarantine",
    "app_events_incremental_append",
    "revenue_area_rollup",
    "restaurant_identity_groups",
    "customer_rfm_scores",
    "cancellation_losses",
    "kitchen_time_percentiles",
    "dish_sales",
    "frequent_dish_sets",
    "session_conversion_funnel",
    "event_transitions",
    "product_cart_conversion",
    "stream_cart_to_purchase",
)


@pytest.fixture(scope="module")
def comparisons(spark, request) -> dict[tuple[str, str], Future]:
    """Run all selected cases concurrently, since serial execution would leave most cores idle."""

    def compare_with_sql(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir),
            name,
            data_dir,
            ordered=name in ORDERED_QUERIES,
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, folder): pool.submit(
                compare_with_sql, name, request.getfixturevalue(folder)
            )
            for name, folder in selected_cases
        }


@pytest.mark.parametrize(
    "wrong", [[(1, "a")], [(1, "a")] * 3, [(1, "a"), (1, "a ")], [(1, "a"), (1, None)]]
)
def test_assert_same_rows_detects_mismatches(wrong):
    with pytest.raises(AssertionError):
        assert_same_rows(wrong, [(1, "a"), (1, "a")])
