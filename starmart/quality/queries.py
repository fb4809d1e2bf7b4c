"""Data quality reports that run on a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmart.functions.times import to_event_time, to_order_time, to_review_time
from starmart.model.layouts import (
    EVENTS,
    ORDER_UPDATES,
    ORDERS,
    REVIEWS,
    SUBJECT_LAYOUTS,
    SURVEY,
)
from starmart.operators.frames import union_all
from starmart.plans.records import complete_orders
from starmart.quality import bills, changes, fields, keys, losses, volumes
from starmart.sources.raw import read_raw


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary key violations that loading orders and updates as is would cause."""
    raw_orders = union_all(
        read_raw(spark, data_dir, layout).drop(layout.position)
        for layout in (ORDERS, ORDER_UPDATES)
    )
    return keys.find_order_key_conflicts(raw_orders)


def foreign_key_violations(
    spark: SparkSession, data_dir: str, built_before: date = date(2024, 3, 1)
) -> DataFrame:
    """Report fact foreign keys that have no match in stale dimensions."""
    sources = (
        read_raw(spark, data_dir, layout) for layout in (ORDERS, EVENTS, REVIEWS)
    )
    return keys.find_stale_references(*sources, built_before)


def required_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that cause a load to drop a record or leave an event without a user."""
    return union_all(
        fields.required_field_violations(
            read_raw(spark, data_dir, layout), layout, ["user_id"]
        )
        for layout in SUBJECT_LAYOUTS
    ).withColumnRenamed("record_pos", "src_pos")


def type_bound_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that are too long or too large to store. Duplicate updates count once."""
    return union_all(
        fields.find_type_bound_violations(read_raw(spark, data_dir, layout), layout)
        for layout in (*SUBJECT_LAYOUTS, ORDER_UPDATES)
    ).distinct()


def source_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source field for missing, padded and unparseable values."""
    return union_all(
        fields.profile_fields(read_raw(spark, data_dir, layout), layout)
        for layout in SUBJECT_LAYOUTS
    )


def order_bill_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose bill amounts do not reconcile and therefore distort revenue."""
    return bills.find_bill_mismatches(
        complete_orders(read_raw(spark, data_dir, ORDERS))
    )


def order_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes made by each order update, as an audit trail for restated revenue."""
    orders, updates = (
        complete_orders(read_raw(spark, data_dir, layout))
        for layout in (ORDERS, ORDER_UPDATES)
    )
    return changes.order_change_log(orders, updates)


def order_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's exported records and amounts into reported and excluded revenue."""
    return losses.reconcile_revenue(read_raw(spark, data_dir, ORDERS))


def misread_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distance strings that the marts drop or parse incorrectly, with order counts."""
    return losses.find_malformed_distances(
        complete_orders(read_raw(spark, data_dir, ORDERS))
    )


def defaulted_survey_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answers that silently become neutral or false, such as "Strongly Agree" and "y"."""
    return losses.find_defaulted_answers(read_raw(spark, data_dir, SURVEY))


def source_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of days between event time and export for each source."""
    event_times = {
        ORDERS: to_order_time(col("order_placed_at")),
        EVENTS: to_event_time(col("event_ts")),
        REVIEWS: to_review_time(col("review_time")),
    }
    return union_all(
        losses.compute_arrival_delays(
            read_raw(spark, data_dir, layout), event_time
        ).select(lit(layout.raw_table).alias("source_table"), "*")
        for layout, event_time in event_times.items()
    )


def export_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a source's export is missing or unusually small or large."""
    sources = {
        layout.raw_table: read_raw(spark, data_dir, layout)
        for layout in SUBJECT_LAYOUTS
    }
    return volumes.compute_volume_alerts(sources)
