"""Streaming jobs for app events: file ingestion, and daily and hourly aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, datediff, lit, to_date, when
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.measures import money_sum
from starmart.functions.text import null_if_missing
from starmart.functions.times import hour_start, to_event_time
from starmart.loads.merging import increment_totals, filter_new_rows, upsert_rows
from starmart.model.layouts import EVENTS
from starmart.model.tables import (
    Table,
    make_columns,
    get_raw_columns,
    get_stored_columns,
)
from starmart.operators.frames import filter_not_null
from starmart.plans.marts import daily_event_counts
from starmart.plans.records import parse_records
from starmart.session import run_in_parallel
from starmart.sources import uploads
from starmart.sources.scratch import materialize
from starmart.sources.store import Draft, TableStore
from starmart.streaming.runner import start

LATE_AFTER_DAYS = 2

INGESTED_EVENTS = Table(
    "ingested_events",
    make_columns(file_id="bigint", record_no="bigint") + get_stored_columns(EVENTS),
)
SKIPPED_FILES = Table(
    "skipped_files", make_columns(file_id="bigint", file_name="string", status="string")
)
EVENT_FUNNEL = Table(
    "event_funnel",
    make_columns(event_name="string", event_date="date", events="bigint"),
    key=("event_name", "event_date"),
)
HOURLY_ACTIVITY = Table(
    "hourly_activity",
    make_columns(
        hour_start="timestamp_ntz",
        event_name="string",
        events="bigint",
        amount="decimal(20,2)",
        late_records="bigint",
    ),
    key=("hour_start", "event_name"),
)
COUNTED_EVENTS = Table(
    "counted_events",
    get_raw_columns(EVENTS) + make_columns(event_time="timestamp_ntz"),
    key=tuple(field.name for field in EVENTS.fields),
    dated_by=lambda: col("event_time"),
)
LATE_EVENTS = Table(
    "late_events",
    make_columns(src_pos="bigint", export_date="date") + COUNTED_EVENTS.columns,
)


def ingest_event_files(
    files: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append cleaned events from valid uploads and record which files were skipped."""

    def ingest_batch(draft: Draft, batch: DataFrame) -> None:
        unpacked = materialize(batch)
        draft.append(
            INGESTED_EVENTS,
            parse_records(uploads.select_uploaded_records(unpacked), EVENTS),
        )
        draft.append(SKIPPED_FILES, unpacked.filter(col("status") != uploads.STATUS_OK))

    return start(
        "event_files", uploads.unpack_uploads(files, EVENTS), store, ingest_batch, every
    )


def keep_event_funnel(
    raw_events: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain daily event counts. The state store holds one count per day and event name."""

    def upsert_counts(draft: Draft, updated_counts: DataFrame) -> None:
        upsert_rows(draft, EVENT_FUNNEL, materialize(updated_counts))

    counts = daily_event_counts(parse_records(raw_events, EVENTS))
    return start(
        "event_funnel", counts, store, upsert_counts, every, output_mode="update"
    )


def keep_hourly_activity(
    raw_events: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Aggregate deduplicated events by hour and route late records to a separate table.

    Lateness is based on the record's export date, not on processing time.
    """
    normalized_cols = {
        field.name: null_if_missing(col(field.name)) for field in EVENTS.fields
    }
    records = raw_events.withColumns(
        {**normalized_cols, "event_time": to_event_time(col("event_ts"))}
    )
    timestamped = filter_not_null(records, "event_time")
    return start("hourly_activity", timestamped, store, _update_hourly_activity, every)


def _update_hourly_activity(draft: Draft, batch: DataFrame) -> None:
    is_late = datediff("export_date", to_date("event_time")) > LATE_AFTER_DAYS
    on_time = batch.filter(~is_late).select(*COUNTED_EVENTS.column_names).distinct()
    new_events, late_events = run_in_parallel(
        batch.sparkSession,
        [
            lambda: draft.append(
                COUNTED_EVENTS, filter_new_rows(draft, COUNTED_EVENTS, on_time)
            ),
            lambda: draft.append(LATE_EVENTS, batch.filter(is_late)),
        ],
    )
    records = new_events.withColumn("late", lit(False)).unionByName(
        late_events.select(*new_events.columns, lit(True).alias("late"))
    )
    increments = (
        parse_records(records, EVENTS)
        .groupBy(hour_start(col("event_time")).alias("hour_start"), "event_name")
        .agg(
            count_if(~col("late")).alias("events"),
            money_sum(when(~col("late"), col("amount"))).alias("amount"),
            count_if("late").alias("late_records"),
        )
    )
    increment_totals(draft, HOURLY_ACTIVITY, increments)
