"""Readers that load the typed inputs of most queries from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.model.layouts import EVENTS, ORDERS, SURVEY
from starmart.plans.records import (
    complete_orders,
    parse_complete_records,
    parse_timed_events,
    parse_records,
)
from starmart.sources.raw import read_raw


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the complete orders with their fact columns, source position and restaurant attributes."""
    return complete_orders(read_raw(spark, data_dir, ORDERS))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all cleaned events, with ``user_id`` instead of a surrogate key."""
    return parse_records(read_raw(spark, data_dir, EVENTS), EVENTS)


def read_timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned events that have a valid ``event_time``."""
    return parse_timed_events(read_raw(spark, data_dir, EVENTS))


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid survey responses, without the surrogate key that is only needed for storage."""
    return parse_complete_records(read_raw(spark, data_dir, SURVEY), SURVEY)
