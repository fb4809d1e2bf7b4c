"""Dry runs of the load jobs against a folder of raw tables.

Each job loads a new warehouse in the scratch folder and reads the result back, showing what the
load would do without modifying a real target.
"""

import uuid
from collections.abc import Iterable
from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starmart.functions.measures import money_sum
from starmart.loads import (
    archive,
    event_batches,
    lookups,
    mart_delivery,
    order_updates,
    quarantine,
    reload_diff,
    star_merge,
    summaries,
)
from starmart.loads.stars import LoadOptions, LoadReport, load_subject
from starmart.loads.warehouse import (
    EVENTS_STAR,
    ORDERS_STAR,
    REVIEWS_STAR,
    SUBJECTS,
    SURVEY_STAR,
    Subject,
    Warehouse,
)
from starmart.model.layouts import EVENTS, ORDER_UPDATES, ORDERS
from starmart.model.tables import (
    DIM_CUSTOMER,
    DIM_CUSTOMER_ORDERS,
    DIM_RESTAURANT,
    DIM_USER,
    FACT_APP_EVENTS,
    FACT_ORDERS,
    FACT_REVIEWS,
    Table,
)
from starmart.operators.frames import create_local_df, union_all
from starmart.operators.sentiment import make_lexicon_scorer
from starmart.plans import facts
from starmart.plans import queries as built
from starmart.plans.views import publish_views, count_view_rows
from starmart.quality.constraints import OVERSIZE, DUPLICATE_KEY
from starmart.session import run_in_parallel
from starmart.sources.raw import read_lexicon, read_raw, read_uploads, get_table_path
from starmart.sources.scratch import materialize, new_scratch_path
from starmart.sources.store import Release, create_scratch_store
from starmart.sources.uploads import STATUS_OK

_FACT_SUBJECTS = (ORDERS_STAR, EVENTS_STAR, REVIEWS_STAR)


def survey_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer survey, and return the stored ``dim_customer``."""
    return _load_scratch_warehouse(spark, data_dir, SURVEY_STAR).read(DIM_CUSTOMER)


def orders_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders star schema, and return the stored ``fact_orders``."""
    return _load_scratch_warehouse(spark, data_dir, ORDERS_STAR).read(FACT_ORDERS)


def app_events_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the events star schema, and return the stored ``fact_app_events``."""
    return _load_scratch_warehouse(spark, data_dir, EVENTS_STAR).read(FACT_APP_EVENTS)


def reviews_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reviews star schema, and return the stored ``fact_reviews``."""
    return _load_scratch_warehouse(spark, data_dir, REVIEWS_STAR).read(FACT_REVIEWS)


def orders_refresh_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a full refresh from orders, then from updates, and report each published state."""
    warehouse = _create_scratch_warehouse(spark)
    attempts = []
    for attempt, layout in enumerate((ORDERS, ORDER_UPDATES), start=1):
        source_df = read_raw(spark, data_dir, layout).withColumnRenamed(
            layout.position, "src_pos"
        )
        report = load_subject(warehouse, ORDERS_STAR, source_df)
        attempts.append(
            _summarize_attempt(attempt, report, warehouse.store(ORDERS_STAR).current())
        )
    return union_all(attempts)


def mart_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the four tables that the marts read, publish the views, and count their rows."""
    warehouse = _create_scratch_warehouse(spark)

    def load_without_validation(subject: Subject, builders: dict) -> None:
        with warehouse.store(subject).change() as draft:
            for table, build in builders.items():
                draft.replace(table, build(spark, data_dir))

    builders_by_subject = {
        ORDERS_STAR: {
            FACT_ORDERS: built.fact_orders,
            DIM_RESTAURANT: built.dim_restaurant,
        },
        EVENTS_STAR: {FACT_APP_EVENTS: built.fact_app_events},
        REVIEWS_STAR: {FACT_REVIEWS: built.fact_reviews},
    }
    run_in_parallel(
        spark,
        [
            partial(load_without_validation, *entry)
            for entry in builders_by_subject.items()
        ],
    )
    mart_namespace = f"{warehouse.namespace}_mart"
    publish_views(
        spark, warehouse.namespace, mart_namespace, new_scratch_path(spark, "marts")
    )
    return count_view_rows(spark, mart_namespace)


def orders_stored_lookups(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 26),
    last_day: date = date(2024, 3, 3),
    status: str = "Rejected",
) -> DataFrame:
    """Store the orders, then query by date range, status, and the top restaurant and customer."""
    with create_scratch_store(spark).change() as draft:
        draft.replace(FACT_ORDERS, built.fact_orders(spark, data_dir))
    top_restaurant_id = lookups.get_most_frequent_value(draft, "restaurant_id")
    top_customer_id = lookups.get_most_frequent_value(draft, "customer_id")
    results = {
        "time": lookups.get_orders_between(draft, first_day, last_day),
        "restaurant": lookups.get_orders_by_value(
            draft, "restaurant_id", top_restaurant_id
        ),
        "customer": lookups.get_orders_by_value(draft, "customer_id", top_customer_id),
        "status": lookups.get_orders_by_value(draft, "order_status", status),
    }
    output_cols = [
        "order_id",
        "restaurant_id",
        "customer_id",
        "order_placed_at",
        "order_status",
        "total",
    ]
    return union_all(
        df.select(lit(name).alias("lookup"), *output_cols)
        for name, df in results.items()
    )


def orders_append_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the updates as new orders, and return each outcome: appended or a rejection reason."""
    store = create_scratch_store(spark)
    with store.change() as draft:
        draft.replace(FACT_ORDERS, built.fact_orders(spark, data_dir))
    with store.change() as draft:
        quarantine.append_new_orders(draft, read_raw(spark, data_dir, ORDER_UPDATES))
    return quarantine.get_update_dispositions(store.current())


def fact_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the orders, upsert the updates, and return the merged fact table."""
    store = create_scratch_store(spark)
    with store.change() as draft:
        order_updates.initialize_orders(draft, read_raw(spark, data_dir, ORDERS))
    with store.change() as draft:
        order_updates.upsert_orders(draft, read_raw(spark, data_dir, ORDER_UPDATES))
    return order_updates.read_merged_orders(store.current())


def dim_restaurant_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the restaurant dimension, merge in restaurants from the updates, and return it."""
    store = create_scratch_store(spark)
    with store.change() as draft:
        draft.replace(DIM_RESTAURANT, built.dim_restaurant(spark, data_dir))
    with store.change() as draft:
        star_merge.merge_restaurants(draft, read_raw(spark, data_dir, ORDER_UPDATES))
    return store.read(star_merge.MERGED_RESTAURANTS)


def orders_star_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically merge updates into the orders star schema, and return before/after row counts."""
    warehouse = _create_scratch_warehouse(spark)
    raw_orders = read_raw(spark, data_dir, ORDERS)
    with warehouse.store(ORDERS_STAR).change() as draft:
        order_updates.initialize_orders(draft, raw_orders)
        star_merge.merge_dimensions(draft, raw_orders)
    counts_before = warehouse.row_counts([ORDERS_STAR])
    with warehouse.store(ORDERS_STAR).change() as draft:
        star_merge.merge_into_star(draft, read_raw(spark, data_dir, ORDER_UPDATES))
    counts_after = warehouse.row_counts([ORDERS_STAR])
    rows = [
        (table, counts_before[table], counts_after[table]) for table in counts_before
    ]
    return create_local_df(
        spark, rows, "table_name string, rows_before long, rows_after long"
    )


def revenue_daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily revenue, update it incrementally, and return each day's before/after totals."""
    store = create_scratch_store(spark)
    with store.change() as before:
        order_updates.initialize_orders(before, read_raw(spark, data_dir, ORDERS))
        summaries.initialize_summary(before, summaries.DAILY_REVENUE)
    with store.change() as after:
        order_updates.upsert_orders(after, read_raw(spark, data_dir, ORDER_UPDATES))
    return summaries.compare_daily_revenue(before, after)


def app_events_incremental_append(
    spark: SparkSession, data_dir: str, second_batch_from: date = date(2024, 3, 1)
) -> DataFrame:
    """Append the events in two batches, replay the second, and return event counts per user."""
    store = create_scratch_store(spark)
    events = read_raw(spark, data_dir, EVENTS)
    is_second_batch = col("export_date") >= second_batch_from
    for batch, batch_filter in (
        (1, ~is_second_batch),
        (2, is_second_batch),
        (2, is_second_batch),
    ):
        event_batches.append_event_batch(
            store, events.filter(batch_filter), batch, check=False
        )
    return event_batches.count_events_per_user(store.current())


class _SimulatedCrash(BaseException):
    """Simulates a process kill mid-refresh: bypasses error handlers and leaves partial writes."""


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(
        spark, new_scratch_path(spark, "warehouse"), f"dw_{uuid.uuid4().hex}"
    )


def _get_source_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return {
        subject.name: get_table_path(data_dir, subject.layout.raw_table)
        for subject in SUBJECTS
    }


def _build_load_options(spark: SparkSession, data_dir: str) -> LoadOptions:
    def score_sentiment(df: DataFrame, text_col: str) -> DataFrame:
        return make_lexicon_scorer(read_lexicon(spark, data_dir))(df, text_col)

    return LoadOptions(
        staging_dir=new_scratch_path(spark, "staging"), scorer=score_sentiment
    )


def _load_scratch_warehouse(
    spark: SparkSession, data_dir: str, subject: Subject
) -> Warehouse:
    warehouse = _create_scratch_warehouse(spark)
    source_df = read_raw(spark, data_dir, subject.layout)
    load_subject(warehouse, subject, source_df, _build_load_options(spark, data_dir))
    return warehouse


def _read_raw_records(
    spark: SparkSession,
    data_dir: str,
    subjects: Iterable[Subject],
    condition: Column | None,
) -> dict[str, DataFrame]:
    raw_dfs = {
        subject.name: read_raw(spark, data_dir, subject.layout) for subject in subjects
    }
    return (
        raw_dfs
        if condition is None
        else {name: df.filter(condition) for name, df in raw_dfs.items()}
    )


def _summarize_attempt(
    attempt: int, report: LoadReport, published: Release
) -> DataFrame:
    violations = {
        "repeated_keys": report.violation_count(FACT_ORDERS, DUPLICATE_KEY),
        "oversize_orders": report.violation_count(FACT_ORDERS, OVERSIZE),
        "oversize_members": report.violation_count(DIM_RESTAURANT, OVERSIZE)
        + report.violation_count(DIM_CUSTOMER_ORDERS, OVERSIZE),
    }
    return published.read(FACT_ORDERS).select(
        lit(attempt).alias("attempt"),
        lit(report.status).alias("status"),
        *(lit(count).cast("bigint").alias(name) for name, count in violations.items()),
        F.count("*").alias("fact_rows"),
        lit(published.read(DIM_RESTAURANT).count())
        .cast("bigint")
        .alias("restaurant_rows"),
        money_sum("total").alias("revenue"),
    )
