"""Builders for the three fact tables. ``flag_ranges`` adds the out-of-range flag checked on load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.functions.times import to_unix_seconds
from starmart.model.layouts import EVENTS, ORDERS, REVIEWS
from starmart.model.tables import FACT_APP_EVENTS, FACT_ORDERS, FACT_REVIEWS, Table
from starmart.operators.ordering import with_row_number
from starmart.operators.sentiment import Scorer
from starmart.operators.skew import lookup
from starmart.plans.records import (
    OUT_OF_RANGE_COLUMN,
    parse_complete_records,
    deduplicate_reviews,
    parse_records,
)


def fact_orders(raw_orders: DataFrame, flag_ranges: bool = False) -> DataFrame:
    """Return one row per complete order. Duplicate ids are left for the key check to reject."""
    return _select_table_columns(
        FACT_ORDERS, parse_complete_records(raw_orders, ORDERS, flag_ranges)
    )


def fact_app_events(
    raw_events: DataFrame, users: DataFrame, flag_ranges: bool = False
) -> DataFrame:
    """Return all events, including duplicates, with keys from the stored ``users`` dimension."""
    events = parse_records(raw_events, EVENTS, flag_ranges)
    return _select_table_columns(
        FACT_APP_EVENTS, lookup(events, users, ["user_id"], "left")
    )


def get_valid_reviews(raw_reviews: DataFrame, flag_ranges: bool = False) -> DataFrame:
    """Return the deduplicated reviews that have an author, a summary and a parseable score."""
    return parse_complete_records(
        deduplicate_reviews(raw_reviews), REVIEWS, flag_ranges
    )


def fact_reviews(
    raw_reviews: DataFrame, scorer: Scorer, flag_ranges: bool = False
) -> DataFrame:
    """Return the valid reviews with their summary sentiment, scored after deduplication."""
    return _select_table_columns(
        FACT_REVIEWS, scorer(get_valid_reviews(raw_reviews, flag_ranges), "summary")
    )


def build_standalone_review_fact(raw_reviews: DataFrame, scorer: Scorer) -> DataFrame:
    """Build the review fact for use outside the star schema: serial key, source user ids, Unix times."""
    numbered = with_row_number(get_valid_reviews(raw_reviews), ["src_pos"], "review_id")
    return scorer(numbered, "summary").select(
        "review_id",
        REVIEWS["user_id"].source_id("reviewer_id").alias("user_id"),
        "score",
        to_unix_seconds(col("time")).alias("time"),
        "summary",
        "sentiment_score",
    )


def _select_table_columns(table: Table, df: DataFrame) -> DataFrame:
    flag_columns = [OUT_OF_RANGE_COLUMN] if OUT_OF_RANGE_COLUMN in df.columns else []
    return df.select(*table.column_names, *flag_columns)
