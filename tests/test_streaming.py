"""Streaming results must match batch results despite out-of-order input and job failures."""

import os
import random
from contextlib import nullcontext
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starmart import session
from starmart.loads.order_updates import read_merged_orders, initialize_orders
from starmart.loads.summaries import read_status_shares
from starmart.model.layouts import EVENTS, ORDER_UPDATES, ORDERS, REVIEWS
from starmart.model.tables import DIM_RESTAURANT, FACT_REVIEWS
from starmart.operators.sentiment import make_lexicon_scorer
from starmart.plans.queries import dim_restaurant
from starmart.sources.filesystem import Folder
from starmart.sources.raw import read_raw
from starmart.streaming import carts, events, orders, queries, reviews, visits
from starmart.streaming.runner import stream_raw, stream_upload_folder, stream_uploads
from tests import samples
from tests.oracle import assert_matches_sql, assert_same_rows


@pytest.fixture(autouse=True)
def daily_periods(configure):
    """Partition by day, the finest grain, so visits and matches span partitions most often."""
    configure({session.PARTITION_GRAIN_CONF: "day"})


@pytest.fixture
def feed(spark, awkward_dir, tmp_path, monkeypatch):
    """Run a job on four shuffled batches, failing once after commit and once before."""
    original_create_text = Folder.create_text

    def fail_after_commit(*args):
        original_create_text(*args)
        raise OSError("made-up crash")

    def fail_before_commit(*args):
        raise OSError("made-up crash")

    def run_batches(layout, start_job):
        table = layout.raw_table if layout else "landing_files"
        read_stream = partial(stream_raw, layout=layout) if layout else stream_uploads
        records = samples.read_records(awkward_dir, table)
        random.Random(6).shuffle(records)
        input_dir = tmp_path / "inbox"
        (input_dir / f"{table}.parquet").mkdir(parents=True)
        commit_fns = [
            original_create_text,
            fail_after_commit,
            fail_before_commit,
            original_create_text,
        ]
        for batch_index, commit_fn in enumerate(commit_fns):
            arrow_table = samples.build_arrow_table(table, records[batch_index::4])
            path = input_dir / f"{table}.parquet" / f"{batch_index}.parquet"
            pq.write_table(arrow_table, path)
            if batch_index == 3:
                # A file that is copied in may keep an old modification time.
                os.utime(path, (1e9, 1e9))
            stream_df = read_stream(spark, str(input_dir))
            monkeypatch.setattr(Folder, "create_text", commit_fn)
            with (
                nullcontext()
                if commit_fn is original_create_text
                else pytest.raises(StreamingQueryException)
            ):
                start_job(stream_df).awaitTermination()

    return run_batches


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (events.keep_event_funnel, events.EVENT_FUNNEL, "stream_event_funnel"),
        (visits.keep_user_visits, visits.VISITS, "stream_user_visits"),
        (carts.keep_cart_matches, carts.MATCHES, "stream_cart_to_purchase"),
    ],
)
def test_event_streams_match_batch_sql(feed, store, awkward_dir, job, table, expected):
    feed(EVENTS, lambda stream_df: job(stream_df, store))
    assert_matches_sql(store.read(table), expected, awkward_dir)


def test_hourly_activity_matches_batch_sql_and_tracks_late_events(
    feed, store, awkward_dir
):
    feed(EVENTS, lambda stream_df: events.keep_hourly_activity(stream_df, store))
    hourly_df = store.read(events.HOURLY_ACTIVITY)
    assert_matches_sql(hourly_df, "stream_hourly_activity", awkward_dir)
    late_record_count = sum(row["late_records"] for row in hourly_df.collect())
    assert store.read(events.LATE_EVENTS).count() == late_record_count > 0


def test_order_upserts_match_batch_sql(spark, feed, store, awkward_dir):
    with store.change() as transaction:
        initialize_orders(transaction, read_raw(spark, awkward_dir, ORDERS))
    feed(ORDER_UPDATES, lambda stream_df: orders.upsert_order_stream(stream_df, store))
    snapshot = store.current()
    assert_matches_sql(read_merged_orders(snapshot), "fact_orders_upsert", awkward_dir)
    assert_matches_sql(
        read_status_shares(snapshot), "stream_order_status_upsert", awkward_dir
    )


def test_event_file_ingestion_matches_single_batch(spark, feed, store, awkward_dir):
    feed(None, lambda stream_df: events.ingest_event_files(stream_df, store))
    single_batch_df = queries.stream_event_files_ingest(spark, awkward_dir)
    assert_same_rows(store.read(events.INGESTED_EVENTS), single_batch_df)


@pytest.mark.parametrize(
    "job",
    [events.keep_hourly_activity, visits.keep_user_visits, carts.keep_cart_matches],
)
def test_commits_batch_with_no_valid_events(spark, store, tmp_path, job):
    (tmp_path / "raw_app_events.parquet").mkdir()
    for batch_index, event_time in enumerate(["2024-01-01", "pending"]):
        batch = [
            samples.event("u1", event_time, event_type=event_type, product_id="p1")
            for event_type in ("add_to_cart", "purchase")
        ]
        arrow_table = samples.build_arrow_table("raw_app_events", batch)
        pq.write_table(
            arrow_table, tmp_path / "raw_app_events.parquet" / f"{batch_index}.parquet"
        )
        job(stream_raw(spark, str(tmp_path), EVENTS), store).awaitTermination()
    assert store.current().number == 2


def test_stream_restart_raises_when_checkpoint_is_missing(spark, store, awkward_dir):
    with store.change() as transaction:
        transaction.notes["last_batch_of_event_funnel"] = 4
    with pytest.raises(RuntimeError, match="count rows twice"):
        events.keep_event_funnel(stream_raw(spark, awkward_dir, EVENTS), store)


def test_ingests_event_files_from_watched_directory(spark, store, tmp_path):
    input_dir = tmp_path / "uploads"
    input_dir.mkdir()
    content = samples.to_csv_bytes(EVENTS, [samples.event("u1")])
    for suffix, file_bytes in (
        ("a", content),
        ("b", content + b'"cut off'),
        ("c", content),
    ):
        (input_dir / f"events_{suffix}.csv").write_bytes(file_bytes)
        events.ingest_event_files(
            stream_upload_folder(spark, str(input_dir)), store
        ).awaitTermination()
    assert_same_rows(store.read(events.INGESTED_EVENTS).select("user_id"), [["u1"]] * 2)
    skipped_df = store.read(events.SKIPPED_FILES).drop("file_id")
    assert_same_rows(skipped_df, [("events_b.csv", "open_quote")])
