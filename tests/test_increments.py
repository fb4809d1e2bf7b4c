"""Tests that incremental loads of out-of-order or replayed batches match a single-batch load."""

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starmart.loads import (
    event_batches,
    order_updates,
    quarantine,
    star_merge,
    summaries,
)
from starmart.loads.stars import load_subject
from starmart.loads.warehouse import EVENTS_STAR, ORDERS_STAR, Warehouse
from starmart.model.layouts import EVENTS, ORDER_UPDATES, ORDERS
from starmart.model.tables import DIM_RESTAURANT, DIM_TIME, FACT_ORDERS
from starmart.plans import dimensions, marts
from starmart.quality.constraints import ConstraintViolationError, count_violations
from starmart.sources.raw import read_raw
from starmart.sources.store import Release
from tests.oracle import assert_matches_sql, assert_same_rows, run_sql
from tests.plans import get_explain_output
from tests.samples import event, create_dataframe, order


@pytest.fixture
def raw_orders(spark, awkward_dir):
    return read_raw(spark, awkward_dir, ORDERS)


@pytest.fixture
def updates(spark, awkward_dir):
    return read_raw(spark, awkward_dir, ORDER_UPDATES)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path), f"dw_{uuid.uuid4().hex}")


def test_upsert_handles_out_of_order_and_replayed_batches(
    store, awkward_dir, raw_orders, updates
):
    with store.change() as before:
        order_updates.initialize_orders(before, raw_orders)
        summaries.initialize_summary(before, summaries.DAILY_REVENUE)
    for batch_filter in (
        "update_seq > 3000",
        "update_seq < 1500",
        "update_seq >= 1500",
    ):
        with store.change() as after:
            order_updates.upsert_orders(after, updates.filter(batch_filter))
    with store.change() as replayed:
        order_updates.upsert_orders(replayed, updates)
    assert replayed.folders == after.folders
    assert_matches_sql(
        order_updates.read_merged_orders(after), "fact_orders_upsert", awkward_dir
    )
    revenue_comparison_df = summaries.compare_daily_revenue(before, after)
    assert_matches_sql(revenue_comparison_df, "revenue_daily_incremental", awkward_dir)


def test_upsert_reads_only_affected_partitions(spark, store, monkeypatch):
    def make_order(order_id: str, day: int, **overrides) -> dict:
        return order(order_id, order_placed_at=f"1:00 PM, May {day} 2024", **overrides)

    records = [make_order(f"o{day}", day) for day in range(1, 6)]
    with store.change() as draft:
        order_updates.initialize_orders(draft, create_dataframe(spark, ORDERS, records))
    scanned_days = set()
    original_read = Release._read_folders

    def spy_read_folders(release, table, folders):
        scanned_days.update(
            int(folder[-2:]) for folder in folders if table.name == FACT_ORDERS.name
        )
        return original_read(release, table, folders)

    def upsert_and_get_scanned_days(update: dict) -> set[int]:
        scanned_days.clear()
        with store.change() as draft:
            order_updates.upsert_orders(
                draft, create_dataframe(spark, ORDER_UPDATES, [update])
            )
        return set(scanned_days)

    monkeypatch.setattr(Release, "_read_folders", spy_read_folders)
    assert upsert_and_get_scanned_days(make_order("o2", 2, update_seq=1)) == {2}
    upsert_and_get_scanned_days(make_order("new", 9, update_seq=2))
    assert upsert_and_get_scanned_days(make_order("o3", 4, update_seq=3)) == {3, 4}
    assert upsert_and_get_scanned_days(make_order("new", 1, update_seq=4)) == {1, 9}
    stored_df = store.read(FACT_ORDERS).select("order_id", F.day("order_placed_at"))
    assert_same_rows(
        stored_df, [("o1", 1), ("new", 1), ("o2", 2), ("o3", 4), ("o4", 4), ("o5", 5)]
    )


def test_get_latest_versions_avoids_sort(raw_orders):
    assert "Sort" not in get_explain_output(
        order_updates.get_latest_versions(raw_orders, "src_pos")
    )


def test_merge_restaurants_is_idempotent(store, awkward_dir, raw_orders, updates):
    with store.change() as draft:
        draft.replace(DIM_RESTAURANT, dimensions.dim_restaurant(raw_orders))
        star_merge.merge_restaurants(draft, updates)
        star_merge.merge_restaurants(draft, updates)
    _, expected_rows = run_sql("dim_restaurant_merge", awkward_dir)
    assert_same_rows(store.read(DIM_RESTAURANT), [row[:-1] for row in expected_rows])


@pytest.mark.parametrize("append_only", [False, True])
def test_merge_into_star_preserves_constraints(spark, warehouse, append_only):
    load_subject(
        warehouse,
        ORDERS_STAR,
        create_dataframe(spark, ORDERS, [order("o1"), order("o2")]),
    )
    updated_order = order(
        "o2", restaurant_id="r2", customer_id="b", order_placed_at="1:00 AM, May 1 2024"
    )
    store = warehouse.store(ORDERS_STAR)
    updates_df = create_dataframe(
        spark,
        ORDER_UPDATES,
        [updated_order, order("o3"), order("o4", customer_id="c" * 97)],
    )
    for _ in range(2):
        with store.change() as draft:
            star_merge.merge_into_star(draft, updates_df, append_only)

    assert (
        count_violations({table: store.read(table) for table in ORDERS_STAR.tables})
        == {}
    )
    assert_same_rows(store.read(DIM_TIME).select("time_key", "month"), [(1, 9), (2, 5)])
    catalog_df = spark.sql(
        f"SELECT order_id, restaurant_id FROM {warehouse.namespace}.fact_orders"
    )
    expected_o2 = ("o2", "r1" if append_only else "r2")
    assert_same_rows(catalog_df, [("o1", "r1"), expected_o2, ("o3", "r1")])
    expected_rejects = [("o4", "oversize")] + (
        [("o2", "existing_key")] if append_only else []
    )
    assert_same_rows(
        store.read(quarantine.QUARANTINE).select("order_id", "reason"), expected_rejects
    )


def test_append_event_batch_is_atomic_and_idempotent(spark, warehouse, monkeypatch):
    load_subject(
        warehouse,
        EVENTS_STAR,
        create_dataframe(spark, EVENTS, [event("u9"), event(None)]),
    )
    store = warehouse.store(EVENTS_STAR)
    batch_df = create_dataframe(
        spark, EVENTS, [event("u7"), event("NA"), event("u1"), event("u9")]
    )
    with pytest.raises(ConstraintViolationError):
        event_batches.append_event_batch(
            store, batch_df.withColumn("amount", lit("1e9")), 1
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(event_batches, "fact_app_events", lambda *args, **kwargs: 1 / 0)
        event_batches.append_event_batch(store, batch_df, 1)
    assert [event_batches.append_event_batch(store, batch_df, 1) for _ in range(2)] == [
        True,
        False,
    ]

    assert_same_rows(
        event_batches.count_events_per_user(store.current()),
        [
            ("CLK_U1", "u9", None, 2),
            ("CLK_U2", None, None, 2),
            ("CLK_U3", "u7", 1, 1),
            ("CLK_U4", "u1", 1, 1),
        ],
    )
    assert spark.table(f"{warehouse.namespace}.fact_app_events").count() == 6
