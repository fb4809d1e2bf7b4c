"""Recommend restaurants that a customer has not ordered from.

Delivery is local, so popularity among nearby customers is the strongest signal. Each customer is
assigned a home area. Candidates are ranked by distinct customers in that area, falling back to
global popularity. This avoids a cross join of customers and restaurants.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    log1p,
    lower,
    max_by,
    row_number,
    sqrt,
    struct,
)

from starmart.operators.frames import explode_range
from starmart.operators.ordering import with_row_number
from starmart.operators.skew import lookup
from starmart.sources.scratch import materialize


def recommend_restaurants(orders: DataFrame, top_n: int = 5) -> DataFrame:
    """Return up to ``top_n`` restaurants per customer, excluding those already ordered from.

    ``orders`` must include each record's own city and subzone.
    """
    area = lower(concat_ws("\n", "city", "subzone")).alias("area")
    order_counts = materialize(
        orders.groupBy("customer_id", "restaurant_id", area).count()
    )
    customers = materialize(_home_areas(order_counts))
    rankings = _popularity_rankings(
        lookup(order_counts.drop("area"), customers, ["customer_id"])
    )

    # Only the first (tried + top_n) rows of a ranking are needed: at most `tried` are excluded.
    bounds = rankings.groupBy("audience").agg(
        F.min("place").alias("top"), F.max("place").alias("end")
    )
    audiences = customers.withColumn("audience", explode(array("home", lit(None))))
    max_rank = least("end", col("top") + col("tried") + top_n - 1)
    rank_ranges = lookup(audiences, materialize(bounds), ["audience"])
    candidates = explode_range(rank_ranges, col("top"), max_rank, "place").select(
        "customer_id", "place"
    )
    rank_window = Window.partitionBy("customer_id").orderBy("place")
    return (
        lookup(candidates, rankings.select("place", "restaurant_id"), ["place"])
        .groupBy("customer_id", "restaurant_id")
        .agg(F.min("place").alias("place"))
        .join(order_counts, ["customer_id", "restaurant_id"], "left_anti")
        .select(
            "customer_id",
            row_number().over(rank_window).alias("pick_rank"),
            "restaurant_id",
        )
        .filter(col("pick_rank") <= top_n)
    )


def _home_areas(order_counts: DataFrame) -> DataFrame:
    """Return each customer's ``home`` area and an upper bound on the restaurants ``tried``."""
    reach = materialize(
        order_counts.groupBy("restaurant_id").agg(count("*").alias("reach"))
    )
    # Down-weight widely popular restaurants, which say little about where a customer lives.
    weight = log1p("count") / sqrt(col("reach") + 100)
    return (
        lookup(order_counts, reach, ["restaurant_id"])
        .groupBy("customer_id", "area")
        .agg(
            F.sum(weight.cast("decimal(18,9)")).alias("evidence"),
            count("*").alias("tried"),
        )
        .groupBy("customer_id")
        .agg(
            max_by("area", struct("evidence", "area")).alias("home"),
            F.sum("tried").alias("tried"),
        )
    )


def _popularity_rankings(order_counts: DataFrame) -> DataFrame:
    """Rank restaurants by distinct customers, per area and globally.

    ``place`` is one row number across all rankings, with the global one (null audience) last.
    """
    customer_counts = (
        order_counts.withColumn("audience", explode(array("home", lit(None))))
        .groupBy("audience", "restaurant_id")
        .agg(count_distinct("customer_id").alias("fans"))
    )
    sort_keys = [asc_nulls_last("audience"), desc("fans"), "restaurant_id"]
    return with_row_number(customer_counts, sort_keys, "place")
