"""Dish sales and market basket analysis based on order line items."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat,
    desc,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    zip_with,
)

from starmart.functions.orders import item_lines, line_dish, line_quantity
from starmart.operators.itemsets import frequent_itemsets
from starmart.operators.ordering import with_running_total
from starmart.sources.scratch import materialize


def dish_sales(orders: DataFrame) -> DataFrame:
    """Aggregate order count and quantity per dish, ranked by quantity within each restaurant."""

    def to_struct(dish: Column, order_count: int, quantity: Column) -> Column:
        return struct(
            dish.alias("dish"),
            lit(order_count).alias("orders"),
            quantity.alias("quantity"),
        )

    # Each line item contributes its quantity and each distinct dish contributes one order, so a
    # dish on two lines counts once without a distinct count over order ids.
    dish_counts = concat(
        zip_with(
            "dishes",
            "lines",
            lambda dish, line: to_struct(dish, 0, line_quantity(line)),
        ),
        transform(array_distinct("dishes"), lambda dish: to_struct(dish, 1, lit(0))),
    )
    dish_totals = (
        orders.withColumn("lines", item_lines("items_in_order"))
        .withColumn("dishes", transform("lines", line_dish))
        .select("restaurant_id", inline(dish_counts))
        .filter(col("dish").isNotNull())
        .groupBy("restaurant_id", "dish")
        .agg(F.sum("orders").alias("orders"), F.sum("quantity").alias("quantity"))
    )
    sort_order = [desc("quantity"), "dish"]
    ranked = with_running_total(
        materialize(dish_totals), ["restaurant_id"], sort_order, lit(1), "dish_rank"
    )
    return ranked.withColumn("dish_rank", col("dish_rank").cast("int"))


def frequent_dish_sets(
    orders: DataFrame,
    max_size: int = 4,
    min_baskets: int = 3,
    inverse_min_support: int = 1000,
) -> DataFrame:
    """Find frequent itemsets of two or more dishes, with their support and lift.

    An itemset must appear in at least ``min_baskets`` baskets and have a support of at least
    ``1 / inverse_min_support``.
    """
    dishes = array_compact(transform(item_lines("items_in_order"), line_dish))
    baskets = materialize(
        orders.groupBy(sort_array(array_distinct(dishes)).alias("items"))
        .agg(F.count("*").alias("baskets"))
        .withColumn("basket_id", sha2(to_json("items"), 256))
    ).filter(size("items") > 0)
    num_baskets = baskets.select(F.sum("baskets")).first()[0] or 0
    min_count = max(min_baskets, math.ceil(num_baskets / inverse_min_support))

    support = try_divide("baskets", lit(num_baskets))
    expected_support = aggregate(
        "item_baskets",
        lit(1.0),
        lambda acc, count: acc * try_divide(count, lit(num_baskets)),
    )
    return frequent_itemsets(baskets, min_count, max_size).select(
        array_join("items", " | ").alias("dishes"),
        size("items").alias("set_size"),
        "baskets",
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )
