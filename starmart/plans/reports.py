"""Dashboard reports: the top rows of a mart in a deterministic sort order.

Spark plans each as a per-partition top-k, which avoids a full sort.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_first, lit

from starmart.model.tables import RESTAURANT_ATTRIBUTES
from starmart.plans import dimensions, marts
from starmart.plans.records import complete_orders
from starmart.sources.scratch import materialize


def latest_orders(
    orders: DataFrame, restaurants: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the most recent orders in the stored fact table, with the base mart's columns."""
    # Computing a cutoff from the timestamp column alone lets the main scan skip nearly all files.
    latest_times = (
        orders.select("order_placed_at").orderBy(desc("order_placed_at")).limit(limit)
    )
    cutoff = lit(
        latest_times.select(F.min("order_placed_at").cast("string")).first()[0]
    )
    recent_orders = orders.filter(
        col("order_placed_at") >= cutoff.cast("timestamp_ntz")
    )
    return _to_base_rows(_top_k_by_time(recent_orders, limit), restaurants, limit)


def latest_raw_orders(raw_orders: DataFrame, limit: int = 20) -> DataFrame:
    """Compute ``latest_orders`` from raw records in one top-k, building only referenced restaurants."""
    required_columns = {*marts.BASE_COLUMNS, "distance", "items_in_order", "src_pos"}
    orders = complete_orders(raw_orders).drop(*RESTAURANT_ATTRIBUTES)
    recent_orders = materialize(
        _top_k_by_time(orders.drop(*set(orders.columns) - required_columns), limit)
    )
    restaurant_ids = [
        row["restaurant_id"] for row in recent_orders.select("restaurant_id").collect()
    ]
    restaurants = dimensions.dim_restaurant(
        raw_orders.filter(col("restaurant_id").isin(restaurant_ids))
    )
    return _to_base_rows(recent_orders, restaurants, limit)


def latest_daily_revenue(orders: DataFrame, limit: int = 20) -> DataFrame:
    """Return daily revenue for the most recent days that have orders."""
    return marts.revenue_daily(orders).orderBy(desc("order_date")).limit(limit)


def top_areas(orders: DataFrame, restaurants: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top areas by revenue."""
    return marts.revenue_by_area(orders, restaurants).limit(limit)


def latest_distance_items(orders: DataFrame, limit: int = 20) -> DataFrame:
    """Return distance, item count and total for the latest orders, nearest first within a day."""
    return (
        marts.distance_items_dist(orders)
        .orderBy(
            desc("order_date"), "distance_km", "items_count", asc_nulls_last("total")
        )
        .limit(limit)
    )


def latest_event_counts(events: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most recent daily event counts, with null dates first."""
    return (
        marts.daily_event_counts(events)
        .orderBy(desc_nulls_first("event_date"), asc_nulls_last("event_name"))
        .limit(limit)
    )


def restaurant_leaderboard(
    orders: DataFrame, restaurants: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the top restaurants by revenue."""
    return marts.top_restaurants(orders, restaurants).limit(limit)


def _top_k_by_time(orders: DataFrame, limit: int) -> DataFrame:
    # Unvalidated orders may have duplicate ids, so source position breaks any remaining ties.
    tie_breakers = [name for name in ("order_id", "src_pos") if name in orders.columns]
    return orders.orderBy(desc("order_placed_at"), *tie_breakers).limit(limit)


def _to_base_rows(
    recent_orders: DataFrame, restaurants: DataFrame, limit: int
) -> DataFrame:
    enriched = marts.with_order_measures(recent_orders.drop(*RESTAURANT_ATTRIBUTES))
    return _top_k_by_time(enriched.join(restaurants, "restaurant_id"), limit).select(
        *marts.BASE_COLUMNS
    )
