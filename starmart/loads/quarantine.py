"""Append-only loading of new orders, with a quarantine table for rejected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnull, lit, when

from starmart.loads.order_updates import (
    VERSIONED_ORDERS,
    update_order_times,
    read_stored_versions,
)
from starmart.loads.summaries import update_summaries
from starmart.model.layouts import ORDER_UPDATES
from starmart.model.tables import Table, make_columns, get_raw_columns
from starmart.operators.frames import any_of
from starmart.operators.skew import lookup
from starmart.plans.records import parse_records
from starmart.quality.constraints import OVERSIZE, DUPLICATE_KEY
from starmart.session import run_in_parallel
from starmart.sources.scratch import materialize
from starmart.sources.store import Draft, Release

APPENDED = "appended"

QUARANTINE = Table(
    "orders_quarantine",
    (
        *make_columns(update_seq="bigint", export_date="date"),
        *get_raw_columns(ORDER_UPDATES),
        *make_columns(reason="string"),
    ),
    key=("update_seq",),
)


def has_oversize_value() -> Column:
    """Return whether any raw order field exceeds its length or range limit. Null counts as false.

    Materialize the result before filtering on it. Otherwise Catalyst infers an exponential number
    of constraints when the filter is followed by a projection of the same cleaned fields.
    """
    bounded_fields = [field for field in ORDER_UPDATES.fields if field.is_bounded]
    return any_of(field.may_be_oversize & field.oversize for field in bounded_fields)


def append_new_orders(draft: Draft, raw_updates: DataFrame) -> None:
    """Append valid orders to the fact table and quarantine the rest unchanged.

    A row is rejected as ``incomplete``, as ``oversize``, as ``existing_key`` if a full load stored
    its order, or as ``repeated_key`` if an earlier update did. Existing rows are never modified,
    and previously processed updates are skipped.
    """
    is_incomplete = any_of(f.value.isNull() for f in ORDER_UPDATES.fields if f.required)
    validation_error = when(is_incomplete, "incomplete").when(
        has_oversize_value(), OVERSIZE
    )
    batch = materialize(
        raw_updates.distinct()
        .join(get_update_dispositions(draft), "update_seq", "left_anti")
        .withColumn("fault", validation_error)
    )
    rejection_reason = coalesce(
        "fault",
        "taken",
        when(col("update_seq") > col("first_seq"), DUPLICATE_KEY),
    )
    key_checks = _check_batch_keys(draft, batch.filter(isnull("fault")))
    checked_updates = lookup(batch, key_checks, ["order_id"], "left").withColumn(
        "reason", rejection_reason
    )
    valid_orders = parse_records(
        checked_updates.filter(isnull("reason")), ORDER_UPDATES
    )
    appended_orders, _ = run_in_parallel(
        raw_updates.sparkSession,
        [
            lambda: draft.append(
                VERSIONED_ORDERS, valid_orders.withColumn("inserted", lit(True))
            ),
            lambda: draft.append(
                QUARANTINE, checked_updates.filter(col("reason").isNotNull())
            ),
        ],
    )
    update_summaries(draft, entered=appended_orders)
    update_order_times(draft, appended_orders)


def get_update_dispositions(release: Release) -> DataFrame:
    """Return the outcome of each update recorded in the fact and quarantine tables."""
    appended_orders = release.read(VERSIONED_ORDERS).filter(
        col("update_seq").isNotNull()
    )
    rejected_updates = release.read(QUARANTINE)
    return appended_orders.select(
        "update_seq", "order_id", lit(APPENDED).alias("disposition")
    ).union(
        rejected_updates.select("update_seq", ORDER_UPDATES["order_id"].value, "reason")
    )


def _check_batch_keys(draft: Draft, valid_updates: DataFrame) -> DataFrame:
    """Return each order's ``first_seq``, and a rejection reason in ``taken`` if its key exists."""
    is_from_full_load = bool_or(isnull("inserted") | ~col("inserted"))
    key_conflicts = (
        read_stored_versions(draft, parse_records(valid_updates, ORDER_UPDATES))
        .groupBy("order_id")
        .agg(
            when(is_from_full_load, "existing_key")
            .otherwise(DUPLICATE_KEY)
            .alias("taken")
        )
    )
    first_seqs = valid_updates.groupBy("order_id").agg(
        F.min("update_seq").alias("first_seq")
    )
    return materialize(first_seqs.join(key_conflicts, "order_id", "left"))
