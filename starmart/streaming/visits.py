"""Sessionize each user's events into visits, ignoring the app's own session IDs."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.events import PURCHASE, is_event
from starmart.functions.times import time_bucket_start
from starmart.loads.merging import upsert_rows
from starmart.model.tables import Table, make_columns
from starmart.plans.records import parse_timed_events
from starmart.sources.scratch import materialize
from starmart.sources.store import Draft, TableStore
from starmart.streaming.runner import start

SESSION_GAP = timedelta(minutes=30)

VISITS = Table(
    "user_visits",
    make_columns(
        user_id="string",
        started_at="timestamp_ntz",
        ended_at="timestamp_ntz",
        events="bigint",
        purchases="bigint",
    ),
    key=("user_id", "started_at"),
    dated_by=lambda: col("ended_at"),
)


def keep_user_visits(
    raw_events: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the visits table. A late event may extend a stored visit or merge two visits."""
    events = parse_timed_events(raw_events).filter(col("user_id").isNotNull())
    stream = events.select("user_id", "event_time", "event_name")
    return start("user_visits", stream, store, _merge_batch, every)


def _merge_batch(draft: Draft, events: DataFrame) -> None:
    # Events in one time bucket are always within the session gap, so pre-aggregate them. Even the
    # most active user then contributes at most one span per half hour to the window function.
    spans = (
        events.groupBy("user_id", time_bucket_start(col("event_time"), SESSION_GAP))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("events"),
            count_if(is_event(PURCHASE)).alias("purchases"),
        )
        .select(*VISITS.column_names)
    )
    if draft.is_empty(VISITS):
        draft.replace(VISITS, _merge_spans(spans))
        return
    spans = materialize(spans)
    adjacent = materialize(_read_adjacent_visits(draft, spans))
    upsert_rows(
        draft,
        VISITS,
        materialize(_merge_spans(spans.union(adjacent))),
        outgoing=adjacent,
    )


def _read_adjacent_visits(draft: Draft, spans: DataFrame) -> DataFrame:
    """Read stored visits within ``SESSION_GAP`` of the time range covered by each user's spans."""
    earliest = F.min("started_at") - SESSION_GAP
    latest = F.max("ended_at") + SESSION_GAP
    first_period = spans.select(draft.period(VISITS, earliest)).first()[0]
    periods = {
        period for period in draft.stored_periods(VISITS) if period >= first_period
    }
    user_bounds = spans.groupBy(col("user_id").alias("user")).agg(
        earliest.alias("earliest"), latest.alias("latest")
    )
    join_condition = [
        col("user_id") == col("user"),
        col("ended_at") >= col("earliest"),
        col("started_at") <= col("latest"),
    ]
    return draft.read(VISITS, periods).join(user_bounds, join_condition, "left_semi")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each user's spans that overlap or are at most ``SESSION_GAP`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    max_prior_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("started_at") > max_prior_end + SESSION_GAP)
        .withColumn("visit", count_if("opens").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
        )
        .drop("visit")
    )
