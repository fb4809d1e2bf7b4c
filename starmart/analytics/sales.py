"""Sales analytics: revenue by area, demand patterns and cancellation losses.

``orders`` has the order fact schema and ``restaurants`` has the restaurant dimension schema.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    grouping,
    hour,
    least,
    lit,
    when,
)

from starmart.functions.measures import money_mean, money_sum, ratio, rounded_percent
from starmart.functions.orders import has_failed
from starmart.functions.times import month_start, weekday_name
from starmart.operators.skew import lookup
from starmart.plans import marts
from starmart.sources.scratch import materialize

LAST_KM_BIN = 20
LAST_ITEMS_BIN = 10


def revenue_area_rollup(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Roll up monthly orders, distinct customers and revenue by subzone, by city and overall.

    ``area_level`` distinguishes subtotal rows from areas with a null city or subzone.
    """
    group_keys = ["order_month", "city", "subzone"]
    area_level = (
        when(grouping("city") == 1, "all")
        .when(grouping("subzone") == 1, "city")
        .otherwise("subzone")
    )
    return (
        marts.with_restaurant(orders, restaurants)
        .withColumn("order_month", month_start("order_placed_at"))
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            area_level.alias("area_level"),
            count_distinct("customer_id").alias("customers"),
            *marts.sales(),
        )
        .select(
            "order_month",
            "area_level",
            "city",
            "subzone",
            "orders",
            "customers",
            "revenue",
        )
    )


def weekday_hour_demand(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Compute orders, revenue, kitchen time and share of city orders by city, weekday and hour."""
    per_restaurant = orders.groupBy(
        "restaurant_id",
        weekday_name("order_placed_at").alias("weekday"),
        hour("order_placed_at").alias("order_hour"),
    ).agg(
        *marts.sales(),
        F.sum("kpt_duration").alias("minutes"),
        count("kpt_duration").alias("timed"),
    )
    city_orders = F.sum("orders").over(Window.partitionBy("city"))
    return (
        per_restaurant.join(restaurants, "restaurant_id")
        .groupBy("city", "weekday", "order_hour")
        .agg(
            *marts.sales_aggregates(),
            ratio(F.sum("minutes"), F.sum("timed")).alias("avg_kitchen_minutes"),
        )
        .withColumn("share", ratio(col("orders"), city_orders))
    )


def distance_items_histogram(orders: DataFrame) -> DataFrame:
    """Bin orders by whole kilometre and item count. The last bin of each is an overflow bin."""
    km_bin = least(floor("distance_km"), lit(LAST_KM_BIN)).cast("int")
    items_bin = least("items_count", lit(LAST_ITEMS_BIN))
    return (
        marts.distance_items_dist(orders)
        .groupBy(km_bin.alias("km_bin"), items_bin.alias("items_bin"))
        .agg(*marts.sales(), money_mean("total").alias("avg_total"))
    )


def cancellation_losses(orders: DataFrame) -> DataFrame:
    """Compute the count, cost and percentage of failed orders by restaurant and reason."""
    is_failed = has_failed(col("order_status"))
    reason = when(is_failed, col("cancellation_reason")).alias("cancellation_reason")
    costs = {
        "lost_total": "total",
        "compensation": "restaurant_compensation",
        "penalty": "restaurant_penalty",
    }
    outcomes = materialize(
        orders.groupBy("restaurant_id", is_failed.alias("failed"), reason).agg(
            count("*").alias("orders"),
            *(money_sum(c).alias(name) for name, c in costs.items()),
        )
    )
    # Reasons are free text, so a window partition per restaurant could be arbitrarily large.
    totals = outcomes.groupBy("restaurant_id").agg(F.sum("orders").alias("all_orders"))
    return lookup(
        outcomes.filter("failed"), materialize(totals), ["restaurant_id"]
    ).select(
        "restaurant_id",
        "cancellation_reason",
        col("orders").alias("failed_orders"),
        *costs,
        rounded_percent(col("orders"), col("all_orders")).alias("pct_of_orders"),
    )
