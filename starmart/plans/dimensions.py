"""Builders for the six dimension tables.

Surrogate keys are assigned in source order (``src_pos``), independent of storage layout and
partitioning. The order dimensions are built from all records, including incomplete ones, so a
member may have no fact row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    isnull,
    min_by,
    month,
    struct,
    to_date,
    year,
)

from starmart.functions.text import prefixed_key
from starmart.functions.times import time_of_day, weekday_name
from starmart.model.layouts import EVENTS, ORDERS, SURVEY
from starmart.model.tables import RESTAURANT_ATTRIBUTES
from starmart.operators.frames import null_safe_join
from starmart.operators.ordering import with_row_number
from starmart.plans.records import parse_complete_records, parse_records

RESPONDENT_PREFIX = "CUS_"
APP_USER_PREFIX = "CLK_U"


def dim_customer(raw_survey: DataFrame, flag_ranges: bool = False) -> DataFrame:
    """Return the valid survey responses. Keys are assigned before filtering, so gaps may occur."""
    responses = raw_survey.select("src_pos", *(field.name for field in SURVEY.fields))
    numbered = with_row_number(responses, ["src_pos"], "customer_id").drop("src_pos")
    key = prefixed_key(col("customer_id"), RESPONDENT_PREFIX)
    return parse_complete_records(
        numbered.withColumn("customer_id", key), SURVEY, flag_ranges
    )


def dim_restaurant(raw_orders: DataFrame) -> DataFrame:
    """Return one row per restaurant, keeping the first record by name and then source position."""
    # Each restaurant has few attribute variants, so deduplicating first leaves few rows to clean and compare.
    variants = raw_orders.groupBy("restaurant_id", *RESTAURANT_ATTRIBUTES).agg(
        F.min("src_pos").alias("src_pos")
    )
    canonical_attributes = min_by(
        struct(*RESTAURANT_ATTRIBUTES), restaurant_sort_key("src_pos")
    )
    return (
        parse_records(variants, ORDERS)
        .filter(col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(canonical_attributes.alias("chosen"))
        .select("restaurant_id", "chosen.*")
    )


def restaurant_sort_key(tie_breaker: str) -> Column:
    """Return the sort key for a restaurant's records: name (nulls last), then ``tie_breaker``."""
    return struct(
        isnull("restaurant_name").alias("unnamed"), "restaurant_name", tie_breaker
    )


def dim_customer_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the distinct customers who placed orders."""
    return parse_records(raw_orders.select("customer_id"), ORDERS).dropna().distinct()


def dim_time(
    raw_orders: DataFrame, existing: DataFrame | None = None, retired_count: int = 0
) -> DataFrame:
    """Return one row per distinct order timestamp, plus one shared by all unparseable timestamps.

    If the ``existing`` dimension is given, only new rows are returned. Their keys are also offset
    by ``retired_count`` to skip the keys of retired members.
    """
    timestamps = parse_records(raw_orders.select("src_pos", "order_placed_at"), ORDERS)
    placed_at = col("order_placed_at")
    return _assign_member_numbers(
        timestamps, "order_placed_at", existing, retired_count
    ).select(
        col("number").alias("time_key"),
        placed_at,
        to_date(placed_at).alias("date"),
        time_of_day(placed_at).alias("time"),
        dayofmonth(placed_at).alias("day"),
        month(placed_at).alias("month"),
        year(placed_at).alias("year"),
        weekday_name(placed_at).alias("weekday"),
    )


def dim_user(
    raw_events: DataFrame, existing: DataFrame | None = None, retired_count: int = 0
) -> DataFrame:
    """Return one row per app user. Anonymous events share one member with a null ``user_id``.

    If the ``existing`` dimension is given, only new rows are returned. Their keys are also offset
    by ``retired_count`` to skip the keys of retired members.
    """
    users = parse_records(raw_events.select("src_pos", "user_id"), EVENTS)
    return _assign_member_numbers(users, "user_id", existing, retired_count).select(
        prefixed_key(col("number"), APP_USER_PREFIX).alias("user_sk"), "user_id"
    )


def dim_reviewer(reviews: DataFrame) -> DataFrame:
    """Return the distinct authors of the given valid reviews."""
    return reviews.select("reviewer_id").distinct()


def _assign_member_numbers(
    records: DataFrame, natural_key: str, existing: DataFrame | None, retired_count: int
) -> DataFrame:
    """Assign each new ``natural_key`` value the next unused ``number``, in first-seen order."""
    members = records.groupBy(natural_key).agg(F.min("src_pos").alias("src_pos"))
    if existing is None:
        return with_row_number(members, ["src_pos"], "number")
    new_members = null_safe_join(
        members, existing.select(natural_key), [natural_key], "left_anti"
    )
    numbered = with_row_number(new_members, ["src_pos"], "number")
    return numbered.withColumn(
        "number", col("number") + existing.count() + retired_count
    )
