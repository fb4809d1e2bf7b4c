"""Tests that archiving neither loses nor duplicates rows and keeps both warehouses usable."""

from datetime import date

import pytest

from starmart.loads import star_merge, summaries
from starmart.loads.archive import ArchiveKeyConflictError, archive_old_facts
from starmart.loads.event_batches import append_event_batch
from starmart.loads.stars import load_subject
from starmart.loads.warehouse import EVENTS_STAR, ORDERS_STAR, Warehouse
from starmart.model.layouts import EVENTS, ORDER_UPDATES, ORDERS
from starmart.model.tables import (
    DIM_RESTAURANT,
    DIM_TIME,
    DIM_USER,
    FACT_APP_EVENTS,
    FACT_ORDERS,
)
from starmart.plans import marts
from starmart.quality.constraints import count_violations
from starmart.sources.filesystem import Folder
from tests.oracle import assert_same_rows
from tests.samples import event, create_dataframe, order

# A Wednesday, so the cutoff falls inside a weekly partition.
CUTOFF_DATE = date(2024, 1, 3)
OLD, NEW = "2024-01-02 23:59:59", "2024-01-03"
EVENT_RECORDS = [event("gone", OLD)] * 2 + [
    event("both", OLD),
    event("both", NEW),
    event("u", "?"),
]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "live"))


@pytest.fixture
def archive(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "cold"))


def test_archiving_preserves_constraints_and_summaries(spark, warehouse, archive):
    before_cutoff = {"order_placed_at": "11:59 PM, January 2 2024"}
    records = [
        order("o1", restaurant_id="closed", **before_cutoff),
        order("o2", **before_cutoff),
        order("o3"),
    ]
    records.append(order(None, restaurant_id="unused"))
    load_subject(warehouse, ORDERS_STAR, create_dataframe(spark, ORDERS, records))
    store = warehouse.store(ORDERS_STAR)
    with store.change() as before:
        summaries.initialize_summary(before, summaries.DAILY_REVENUE)
    archive_old_facts(warehouse, archive, CUTOFF_DATE)
    combined_df = store.read(FACT_ORDERS).union(archive.read(FACT_ORDERS))
    assert_same_rows(combined_df, before.read(FACT_ORDERS))

    with store.change() as draft:
        late_order = order("o4", order_placed_at="1:00 PM, May 1 2024")
        star_merge.merge_into_star(
            draft, create_dataframe(spark, ORDER_UPDATES, [late_order])
        )
    for tier, restaurant_ids in (
        (warehouse, {"r1", "unused"}),
        (archive, {"r1", "closed"}),
    ):
        assert (
            count_violations({table: tier.read(table) for table in ORDERS_STAR.tables})
            == {}
        )
        assert {row[0] for row in tier.read(DIM_RESTAURANT).collect()} == restaurant_ids
    assert {row["time_key"] for row in store.read(DIM_TIME).collect()} == {2, 3}
    assert_same_rows(
        summaries.read_daily_revenue(draft),
        marts.revenue_daily(store.read(FACT_ORDERS)),
    )


def test_archives_exactly_once_across_failure_retries_and_late_events(
    spark, warehouse, archive, monkeypatch
):
    load_subject(warehouse, EVENTS_STAR, create_dataframe(spark, EVENTS, EVENT_RECORDS))
    original_create_text = Folder.create_text

    def fail_before_warehouse_commit(folder, *args):
        if folder.path.startswith(warehouse.root.path):
            raise ConnectionError
        original_create_text(folder, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "create_text", fail_before_warehouse_commit)
        archive_old_facts(warehouse, archive, CUTOFF_DATE)

    def count_events() -> list[int]:
        return [tier.read(FACT_APP_EVENTS).count() for tier in (warehouse, archive)]

    assert count_events() == [5, 3]
    for _ in range(2):
        archive_old_facts(warehouse, archive, CUTOFF_DATE)
        assert count_events() == [2, 3]

    late_events_df = create_dataframe(
        spark, EVENTS, [event("both", OLD), event("new", NEW)]
    )
    append_event_batch(warehouse.store(EVENTS_STAR), late_events_df, 1)
    archive_old_facts(warehouse, archive, CUTOFF_DATE)
    assert count_events() == [3, 4]
    assert_same_rows(archive.read(DIM_USER), [("CLK_U1", "gone"), ("CLK_U2", "both")])
    users = dict(warehouse.read(DIM_USER).collect())
    assert users == {"CLK_U2": "both", "CLK_U3": "u", "CLK_U4": "new"}


def test_archiving_after_reload_is_idempotent_unless_surrogate_keys_change(
    spark, warehouse, archive
):
    for _ in range(2):
        load_subject(
            warehouse, EVENTS_STAR, create_dataframe(spark, EVENTS, EVENT_RECORDS)
        )
        archive_old_facts(warehouse, archive, CUTOFF_DATE)
    reordered_records = [event("u", OLD), *EVENT_RECORDS]
    load_subject(
        warehouse, EVENTS_STAR, create_dataframe(spark, EVENTS, reordered_records)
    )
    with pytest.raises(ArchiveKeyConflictError):
        archive_old_facts(warehouse, archive, CUTOFF_DATE)
    assert [tier.read(FACT_APP_EVENTS).count() for tier in (warehouse, archive)] == [
        6,
        3,
    ]
