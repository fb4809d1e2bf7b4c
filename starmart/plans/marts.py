"""Builders for the eight marts, from DataFrames with the warehouse table schemas.

Every order's restaurant is in the dimension, so marts without restaurant columns skip the
join, and the others aggregate before it. Orders of every status count as revenue.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    desc_nulls_first,
    to_date,
)

from starmart.functions.measures import money_mean, money_sum, rounded_percent
from starmart.functions.orders import DISCOUNTS, distance_km, items_count
from starmart.functions.times import to_event_time
from starmart.model.tables import RESTAURANT_ATTRIBUTES
from starmart.operators.frames import filter_not_null
from starmart.operators.skew import lookup
from starmart.sources.scratch import materialize

BASE_COLUMNS = (
    "order_id",
    "order_placed_at",
    "order_date",
    "order_status",
    "delivery_type",
    "distance_km",
    "items_count",
    "bill_subtotal",
    "packaging_charges",
    *DISCOUNTS,
    "total",
    "restaurant_id",
    *RESTAURANT_ATTRIBUTES,
)


def order_date() -> Column:
    """Return the date on which an order was placed."""
    return to_date("order_placed_at").alias("order_date")


def sales() -> tuple[Column, Column]:
    """Return the ``orders`` and ``revenue`` aggregates for order-level rows."""
    return count("*").alias("orders"), money_sum("total").alias("revenue")


def sales_aggregates() -> tuple[Column, Column]:
    """Return the aggregates that roll up pre-aggregated ``orders`` and ``revenue``."""
    return F.sum("orders").alias("orders"), money_sum("revenue").alias("revenue")


def revenue_sort_order(*tie_breakers: str) -> list[Column]:
    """Return a descending revenue sort order. Nulls sort first so that missing revenue is visible."""
    return [desc_nulls_first("revenue"), *map(asc_nulls_last, tie_breakers)]


def date_and_name_sort_order() -> list[Column]:
    """Return the sort order for daily event counts."""
    return [asc_nulls_last("event_date"), asc_nulls_last("event_name")]


def with_order_measures(orders: DataFrame) -> DataFrame:
    """Add ``order_date``, ``distance_km`` and ``items_count``."""
    return orders.select(
        "*",
        order_date(),
        distance_km("distance").alias("distance_km"),
        items_count("items_in_order").alias("items_count"),
    )


def with_restaurant(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Add the restaurant name and area from the stored dimension, replacing any on the order."""
    return lookup(orders.drop(*RESTAURANT_ATTRIBUTES), restaurants, ["restaurant_id"])


def with_percent_of_orders(groups: DataFrame) -> DataFrame:
    """Add ``pct``, each group's percentage of total ``orders``."""
    groups = materialize(groups)
    total = groups.select(F.sum("orders")).scalar()
    return groups.withColumn("pct", rounded_percent(col("orders"), total))


def restaurant_sales(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return the order count, revenue, name and area of each restaurant that has orders."""
    return (
        orders.groupBy("restaurant_id")
        .agg(*sales())
        .join(restaurants, "restaurant_id")
        .select(
            "restaurant_id", "restaurant_name", "city", "subzone", "orders", "revenue"
        )
    )


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Count events per name and date, unsorted. Unparseable timestamps are grouped under a null date."""
    event_date = to_date(to_event_time(col("timestamp"))).alias("event_date")
    return events.groupBy("event_name", event_date).agg(count("*").alias("events"))


def orders_base(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return every order with its restaurant, date, numeric distance and item count."""
    return with_restaurant(with_order_measures(orders), restaurants).select(
        *BASE_COLUMNS
    )


def revenue_daily(orders: DataFrame) -> DataFrame:
    """Return order count, revenue and average order value (``aov``) per day, oldest first."""
    daily_sales = orders.groupBy(order_date()).agg(
        *sales(), money_mean("total").alias("aov")
    )
    return daily_sales.orderBy("order_date")


def revenue_by_area(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return order count and revenue per restaurant city and subzone, highest revenue first."""
    area_sales = (
        restaurant_sales(orders, restaurants)
        .groupBy("city", "subzone")
        .agg(*sales_aggregates())
    )
    return area_sales.orderBy(*revenue_sort_order("city", "subzone"))


def order_status_ratio(orders: DataFrame) -> DataFrame:
    """Return the count and percentage of orders per status, most frequent first."""
    status_counts = orders.groupBy("order_status").agg(count("*").alias("orders"))
    return with_percent_of_orders(status_counts).orderBy(
        desc("orders"), asc_nulls_last("order_status")
    )


def distance_items_dist(orders: DataFrame) -> DataFrame:
    """Return distance, item count and total for every order with a known distance, without binning."""
    measures = with_order_measures(orders).select(
        "order_date", "distance_km", "items_count", "total"
    )
    return filter_not_null(measures, "distance_km")


def event_funnel(events: DataFrame) -> DataFrame:
    """Count events per name and date, sorted by date and then name."""
    return daily_event_counts(events).orderBy(*date_and_name_sort_order())


def reviews_summary(reviews: DataFrame) -> DataFrame:
    """Return the review count and mean sentiment per score, lowest score first."""
    return (
        reviews.groupBy("score")
        .agg(count("*").alias("reviews"), avg("sentiment_score").alias("avg_sentiment"))
        .orderBy("score")
    )


def top_restaurants(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return all restaurants that have orders, highest revenue first."""
    return restaurant_sales(orders, restaurants).orderBy(
        *revenue_sort_order("restaurant_id")
    )
