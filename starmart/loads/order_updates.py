"""Upserts of corrected and late-arriving orders into the orders fact table.

Each row records the update that wrote it, so batches can arrive out of order or be replayed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from starmart.loads.merging import upsert_rows
from starmart.loads.summaries import SUMMARY_INPUT_COLUMNS, update_summaries
from starmart.model.tables import FACT_ORDERS, Table, make_columns
from starmart.plans.records import complete_orders
from starmart.sources.scratch import materialize
from starmart.sources.store import Draft, Release

# Both columns are null for rows written by a full load. ``inserted`` marks an order that
# originated from an update.
VERSIONED_ORDERS = FACT_ORDERS.extended(update_seq="bigint", inserted="boolean")

# Index of every timestamp an order has been stored under, used to locate orders whose date changed.
# It is built lazily and is append-only: a stale entry only costs an extra partition read.
ORDER_TIMES = Table(
    "order_times",
    make_columns(order_id="string", order_placed_at="timestamp_ntz"),
    sorted_by=("order_id",),
)


def get_latest_versions(raw_orders: DataFrame, sequence_col: str) -> DataFrame:
    """Return each order's complete record with the highest ``sequence_col``, including duplicates.

    Superseded versions are found using two columns to avoid sorting or aggregating full records.
    """
    orders = complete_orders(raw_orders).select(*FACT_ORDERS.column_names, sequence_col)
    latest_seqs = orders.groupBy("order_id").agg(
        F.max(sequence_col).alias(sequence_col)
    )
    superseded_seqs = (
        orders.select(sequence_col)
        .distinct()
        .join(latest_seqs, sequence_col, "left_anti")
    )
    return orders.join(materialize(superseded_seqs), sequence_col, "left_anti")


def initialize_orders(draft: Draft, raw_orders: DataFrame) -> None:
    """Store each order's latest record as the baseline for updates."""
    draft.folders.pop(ORDER_TIMES.name, None)
    draft.replace(FACT_ORDERS, get_latest_versions(raw_orders, "src_pos"))


def read_stored_versions(draft: Draft, batch: DataFrame) -> DataFrame:
    """Read the stored summary input and metadata columns for the orders in a batch.

    Most updates keep the order date, so the batch's partitions are searched first. Only IDs not
    found there are looked up in ``ORDER_TIMES``, and only their partitions are then read.
    """

    def read_matching_orders(order_ids: DataFrame, periods: set[str]) -> DataFrame:
        matched_df = draft.read(VERSIONED_ORDERS, periods).join(
            order_ids, "order_id", "left_semi"
        )
        return matched_df.select(
            "order_id", *SUMMARY_INPUT_COLUMNS, "update_seq", "inserted"
        )

    order_ids = batch.select("order_id").distinct()
    batch_periods = draft.periods_of(FACT_ORDERS, batch)
    if batch_periods >= draft.stored_periods(FACT_ORDERS):
        return read_matching_orders(order_ids, batch_periods)
    matched_orders = materialize(read_matching_orders(order_ids, batch_periods))
    unmatched_ids = materialize(order_ids.join(matched_orders, "order_id", "left_anti"))
    if unmatched_ids.isEmpty():
        return matched_orders
    if not draft.has(ORDER_TIMES):
        draft.replace(ORDER_TIMES, draft.read(FACT_ORDERS))
    order_times = draft.read(ORDER_TIMES).join(unmatched_ids, "order_id", "left_semi")
    return matched_orders.union(
        read_matching_orders(
            unmatched_ids, draft.periods_of(FACT_ORDERS, order_times) - batch_periods
        )
    )


def update_order_times(draft: Draft, orders: DataFrame) -> None:
    """Append orders that are new or have a changed timestamp to ``ORDER_TIMES``, if it exists."""
    if draft.has(ORDER_TIMES) and not orders.isEmpty():
        draft.append(ORDER_TIMES, orders)


def upsert_orders(draft: Draft, raw_updates: DataFrame) -> None:
    """Upsert each order's latest update, unless the same or a newer version is already stored."""
    updates = materialize(get_latest_versions(raw_updates, "update_seq").distinct())
    stored_versions = read_stored_versions(draft, updates).select(
        "order_id",
        struct(*SUMMARY_INPUT_COLUMNS, "update_seq", "inserted").alias("old"),
    )
    changes = materialize(
        updates.join(stored_versions, "order_id", "left")
        .filter(isnull("old.update_seq") | (col("old.update_seq") < col("update_seq")))
        .withColumn("inserted", isnull("old") | col("old.inserted").eqNullSafe(True))
    )
    superseded_versions = changes.filter(col("old").isNotNull()).select(
        "order_id", "old.*"
    )
    upsert_rows(
        draft,
        VERSIONED_ORDERS,
        changes,
        superseded_versions.select("order_id", "order_placed_at"),
    )
    update_summaries(draft, entered=changes, left=superseded_versions)
    is_time_unchanged = col("order_placed_at").eqNullSafe(col("old.order_placed_at"))
    update_order_times(draft, changes.filter(~is_time_unchanged))


def read_merged_orders(release: Release) -> DataFrame:
    """Read the orders fact table with each row's ``merge_action``: kept, inserted or updated."""
    action = (
        when(isnull("update_seq"), "kept")
        .when(col("inserted"), "inserted")
        .otherwise("updated")
    )
    orders = release.read(VERSIONED_ORDERS)
    return orders.select(*FACT_ORDERS.column_names, action.alias("merge_action"))
