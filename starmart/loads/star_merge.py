"""Constraint-preserving merges of order updates into the dimensions and the full star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    col,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from starmart.loads.merging import get_deleted_member_count, filter_new_rows
from starmart.loads.order_updates import upsert_orders
from starmart.loads.quarantine import QUARANTINE, append_new_orders, has_oversize_value
from starmart.model.tables import (
    DIM_CUSTOMER_ORDERS,
    DIM_RESTAURANT,
    DIM_TIME,
    RESTAURANT_ATTRIBUTES,
)
from starmart.plans import dimensions
from starmart.quality.constraints import OVERSIZE
from starmart.session import run_in_parallel
from starmart.sources.scratch import materialize
from starmart.sources.store import Draft

# ``merge_action`` records whether the latest merge inserted, updated or kept the row.
MERGED_RESTAURANTS = DIM_RESTAURANT.extended(merge_action="string")


def merge_into_star(
    draft: Draft, raw_updates: DataFrame, append_only: bool = False
) -> None:
    """Merge updates into the fact table and its three dimensions, preserving all constraints.

    Updates with an oversize value are quarantined. With ``append_only``, any update that is not a
    complete, new order is also quarantined.
    """
    checked_updates = materialize(
        raw_updates.withColumn("reason", when(has_oversize_value(), OVERSIZE))
    )
    valid_updates = checked_updates.filter(isnull("reason"))
    merge_dimensions(draft, valid_updates)
    if append_only:
        append_new_orders(draft, raw_updates)
        return
    rejected_updates = checked_updates.filter(isnotnull("reason")).distinct()
    draft.append(QUARANTINE, filter_new_rows(draft, QUARANTINE, rejected_updates))
    upsert_orders(draft, valid_updates)


def merge_dimensions(draft: Draft, raw_updates: DataFrame) -> None:
    """Merge new members into all three dimensions, continuing the ``time_key`` sequence."""
    records = _to_export_layout(raw_updates)

    def add_customers() -> None:
        customers = dimensions.dim_customer_orders(records)
        draft.append(
            DIM_CUSTOMER_ORDERS, filter_new_rows(draft, DIM_CUSTOMER_ORDERS, customers)
        )

    def add_times() -> None:
        existing_times = draft.read(DIM_TIME)
        deleted_count = get_deleted_member_count(draft, DIM_TIME)
        draft.append(
            DIM_TIME, dimensions.dim_time(records, existing_times, deleted_count)
        )

    merge_tasks = [add_customers, add_times, lambda: merge_restaurants(draft, records)]
    run_in_parallel(records.sparkSession, merge_tasks)


def merge_restaurants(draft: Draft, raw_updates: DataFrame) -> None:
    """Upsert restaurants, keeping the name that sorts first to match a full rebuild."""
    candidates = dimensions.dim_restaurant(_to_export_layout(raw_updates))
    combined_df = (
        draft.read(DIM_RESTAURANT)
        .withColumn("is_new", lit(False))
        .unionByName(candidates.withColumn("is_new", lit(True)))
    )
    preferred_record = min_by(
        struct(*RESTAURANT_ATTRIBUTES, "is_new"),
        dimensions.restaurant_sort_key("is_new"),
    )
    action = (
        when(col("only_new"), "inserted")
        .when(col("chosen.is_new"), "updated")
        .otherwise("kept")
    )
    merged_df = (
        combined_df.groupBy("restaurant_id")
        .agg(preferred_record.alias("chosen"), bool_and("is_new").alias("only_new"))
        .select("restaurant_id", "chosen.*", action.alias("merge_action"))
    )
    draft.replace(MERGED_RESTAURANTS, merged_df)


def _to_export_layout(raw_updates: DataFrame) -> DataFrame:
    return raw_updates.withColumnRenamed("update_seq", "src_pos")
