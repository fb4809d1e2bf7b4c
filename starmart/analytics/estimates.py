"""Approximate aggregations using mergeable sketches of bounded size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    to_date,
    when,
)

from starmart.functions.events import PRODUCT_VIEW, is_event
from starmart.functions.times import month_start
from starmart.model.tables import Table, make_columns
from starmart.plans.marts import with_restaurant

DAILY_USER_SKETCHES = Table(
    "daily_user_sketches",
    make_columns(event_date="date", events="bigint", users="binary"),
    key=("event_date",),
)
ACTIVE_WINDOW_DAYS = (1, 7, 30)

# 2^14 HyperLogLog registers give a standard error of 0.8% using at most 16 KB per day.
_USER_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# With this many counters, the frequent-items sketch error is at most 0.03% of total views.
_PRODUCT_COUNTERS = 12_000
_MERGE_SALT_BUCKETS = 256


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Compute an exact event count and an HLL user sketch per day, excluding null user ids."""
    return (
        events.filter(col("user_id").isNotNull())
        .withColumn("lane", _merge_salt())
        .groupBy(to_date("event_time").alias("event_date"), "lane")
        .agg(
            count("*").alias("events"),
            hll_sketch_agg("user_id", _USER_SKETCH_BITS).alias("users"),
        )
        .groupBy("event_date")
        .agg(F.sum("events").alias("events"), hll_union_agg("users").alias("users"))
    )


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users over trailing 1-, 7- and 30-day windows from the daily sketches."""
    offset = col("age")
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(offset < days, col("users"))))
        for days in ACTIVE_WINDOW_DAYS
    ]
    return (
        sketches.withColumn("age", explode(lit(list(range(max(ACTIVE_WINDOW_DAYS))))))
        .groupBy(date_add("event_date", offset).alias("event_date"))
        .agg(
            F.sum(when(offset == 0, col("events"))).alias("events"),
            *(
                users.alias(f"users_{days}d")
                for days, users in zip(ACTIVE_WINDOW_DAYS, estimates)
            ),
        )
        .filter(col("events").isNotNull())
    )


def order_value_quantiles(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of order totals by city and month."""
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        "total", [p / 100 for p in percents], _QUANTILE_ACCURACY
    )
    return (
        with_restaurant(orders, restaurants)
        .groupBy("city", month_start("order_placed_at").alias("order_month"))
        .agg(
            count("total").alias("orders"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ),
        )
        .filter(col("orders") > 0)
    )


def frequent_products(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find products with at least ``min_share`` of a month's views, with estimated view counts.

    The threshold is 10% below ``min_share`` so that sketch error causes no false negatives.
    """
    threshold = 0.9 * min_share
    num_counters = lit(_PRODUCT_COUNTERS)
    sketch = call_function("approx_top_k_accumulate", col("productid"), num_counters)
    merged = call_function("approx_top_k_combine", col("sketch"), num_counters)
    top_k = call_function(
        "approx_top_k_estimate", merged, lit(math.ceil(2 / min_share))
    )
    return (
        events.filter(is_event(PRODUCT_VIEW) & col("productid").isNotNull())
        .withColumn("lane", _merge_salt())
        .groupBy(month_start("event_time").alias("event_month"), "lane")
        .agg(count("*").alias("views"), sketch.alias("sketch"))
        .groupBy("event_month")
        .agg(F.sum("views").alias("month_views"), top_k.alias("top"))
        .select("event_month", inline("top").alias("productid", "views"), "month_views")
        .filter(col("views") >= threshold * col("month_views"))
        .select("event_month", "productid", "month_views", "views")
    )


def _merge_salt() -> Column:
    """Return a salt so that no single task merges sketches from every partition of a large scan."""
    return pmod(spark_partition_id(), _MERGE_SALT_BUCKETS)
