"""Pre-load primary key and foreign key checks on raw records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starmart.functions.text import null_if_missing
from starmart.model.layouts import EVENTS, ORDERS, REVIEWS
from starmart.model.tables import DIM_RESTAURANT
from starmart.operators.frames import union_all
from starmart.plans.facts import get_valid_reviews
from starmart.plans.records import (
    complete_orders,
    parse_complete_records,
    parse_records,
)
from starmart.quality.constraints import (
    find_foreign_key_violations,
    find_primary_key_violations,
)
from starmart.sources.scratch import materialize


def find_order_key_conflicts(raw_orders: DataFrame) -> DataFrame:
    """Return keys that would be null or duplicated in the orders star schema if loaded as is."""
    raw_restaurants = raw_orders.select(*DIM_RESTAURANT.column_names).distinct()
    ids = raw_orders.select(
        *(
            null_if_missing(col(name)).alias(name)
            for name in ("order_id", "customer_id")
        )
    )
    key_checks = [
        ("fact_orders", ids, "order_id"),
        (
            "dim_restaurant",
            parse_records(raw_restaurants, ORDERS).distinct(),
            "restaurant_id",
        ),
        ("dim_customer_orders", ids.select("customer_id").distinct(), "customer_id"),
    ]
    return union_all(
        find_primary_key_violations(df, key).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name, df, key in key_checks
    )


def find_stale_references(
    raw_orders: DataFrame,
    raw_events: DataFrame,
    raw_reviews: DataFrame,
    built_before: date,
) -> DataFrame:
    """Return source IDs used by facts but missing from dimensions built before the given date."""
    is_before_cutoff = col("export_date") < built_before
    orders = materialize(
        complete_orders(raw_orders).select("restaurant_id", "customer_id")
    )
    earlier_orders = parse_records(raw_orders.filter(is_before_cutoff), ORDERS)
    events = parse_records(raw_events, EVENTS)
    earlier_reviews = parse_complete_records(
        raw_reviews.filter(is_before_cutoff), REVIEWS
    )
    references = [
        ("dim_restaurant", ORDERS["restaurant_id"], orders, earlier_orders),
        ("dim_customer_orders", ORDERS["customer_id"], orders, earlier_orders),
        ("dim_user", EVENTS["user_id"], events, events.filter(is_before_cutoff)),
        (
            "dim_reviewer",
            REVIEWS["user_id"],
            get_valid_reviews(raw_reviews),
            earlier_reviews,
        ),
    ]
    violation_dfs = []
    for dim_name, field, fact_df, dim_df in references:
        key = field.stored.name
        violation_dfs.append(
            find_foreign_key_violations(
                fact_df, dim_df.select(key).distinct(), key
            ).select(
                lit(dim_name).alias("dimension"),
                field.source_id("key_value").alias("key_value"),
                "fact_rows",
            )
        )
    return union_all(violation_dfs)
