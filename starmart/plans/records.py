"""Parsing of raw text records into typed records according to their source layout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, find_in_set, isnotnull, lit, when

from starmart.functions.text import null_if_missing
from starmart.functions.times import to_event_time
from starmart.model.layouts import EVENTS, ORDERS, REVIEWS, SourceLayout
from starmart.operators.frames import all_of, prevent_filter_pushdown, filter_not_null

OUT_OF_RANGE_COLUMN = "out_of_range"


def parse_records(
    raw: DataFrame, layout: SourceLayout, flag_ranges: bool = False
) -> DataFrame:
    """Parse the layout's fields into their stored names and types. Other columns pass through.

    Out-of-range numbers become null. ``flag_ranges`` adds ``OUT_OF_RANGE_COLUMN``, a
    comma-separated list of the affected fields, so that a load can reject the record.
    """
    raw_columns = set(raw.columns)
    fields = {field.name: field for field in layout.fields if field.name in raw_columns}
    columns = [name for name in raw.columns if name not in fields]
    columns += [field.value.alias(field.stored.name) for field in fields.values()]
    if flag_ranges:
        numeric_fields = [field for field in fields.values() if field.kind.is_number]
        out_of_range = concat_ws(
            ",", *(when(field.oversize, field.stored.name) for field in numeric_fields)
        )
        columns.append(out_of_range.alias(OUT_OF_RANGE_COLUMN))
    return raw.select(*columns)


def parse_complete_records(
    raw: DataFrame, layout: SourceLayout, flag_ranges: bool = False
) -> DataFrame:
    """Parse records and drop those that are missing a required field.

    With ``flag_ranges``, an out-of-range required number flags the record instead of dropping it.
    """
    required_fields = [field for field in layout.fields if field.required]
    # Null checks on raw columns need no parsing, so they are pushed down to the scan.
    prefiltered = raw.filter(all_of(isnotnull(field.name) for field in required_fields))
    records = parse_records(prefiltered, layout, flag_ranges)
    conditions = []
    for field in required_fields:
        name = field.stored.name
        if field.kind.parse:
            records = prevent_filter_pushdown(records, name)
        is_present = col(name).isNotNull()
        if flag_ranges and field.kind.is_number:
            is_present |= find_in_set(lit(name), OUT_OF_RANGE_COLUMN) > 0
        conditions.append(is_present)
    return records.filter(all_of(conditions))


def complete_orders(raw_orders: DataFrame) -> DataFrame:
    """Return orders of any status with all three ids and a valid timestamp. Duplicates are kept."""
    return parse_complete_records(raw_orders, ORDERS)


def parse_timed_events(raw_events: DataFrame) -> DataFrame:
    """Parse events and add ``event_time``, dropping those with an unparseable timestamp."""
    events = parse_records(raw_events, EVENTS)
    events = events.withColumn("event_time", to_event_time(col("timestamp")))
    return filter_not_null(events, "event_time")


def deduplicate_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Deduplicate raw reviews, keeping the lowest ``src_pos`` of each.

    The source repeats a review for each product variant. Duplicates are matched on the raw text of
    the four loaded fields, so scores of ``5`` and ``5.0`` count as different reviews.
    """
    dedup_keys = [
        null_if_missing(col(field.name)).alias(field.name) for field in REVIEWS.fields
    ]
    return raw_reviews.groupBy(*dedup_keys).agg(F.min("src_pos").alias("src_pos"))
