"""The dimensions, facts, marts and reports, computed directly from a directory of raw tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.model.layouts import EVENTS, ORDERS, REVIEWS, SURVEY
from starmart.operators.sentiment import (
    Analyser,
    make_analyser_scorer,
    make_lexicon_scorer,
    score_by_everyday_words,
)
from starmart.plans import dimensions, facts, marts, reports
from starmart.plans.inputs import read_events, read_orders
from starmart.plans.records import parse_complete_records
from starmart.sources.raw import read_lexicon, read_raw
from starmart.sources.scratch import materialize


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid survey responses, keyed by source position."""
    return dimensions.dim_customer(read_raw(spark, data_dir, SURVEY))


def dim_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per restaurant, with conflicting names and areas resolved."""
    return dimensions.dim_restaurant(read_raw(spark, data_dir, ORDERS))


def dim_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customers who placed orders."""
    return dimensions.dim_customer_orders(read_raw(spark, data_dir, ORDERS))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order timestamps, with serial keys and calendar attributes."""
    return dimensions.dim_time(read_raw(spark, data_dir, ORDERS))


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the app users, with dense surrogate keys in first-seen order."""
    return dimensions.dim_user(read_raw(spark, data_dir, EVENTS))


def dim_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors of at least one valid review."""
    return dimensions.dim_reviewer(
        parse_complete_records(read_raw(spark, data_dir, REVIEWS), REVIEWS)
    )


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, complete orders, before constraint checks."""
    return facts.fact_orders(read_raw(spark, data_dir, ORDERS))


def fact_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned events with their user keys, before constraint checks."""
    return facts.fact_app_events(
        read_raw(spark, data_dir, EVENTS), dim_user(spark, data_dir)
    )


def fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid reviews scored with the lexicon, before constraint checks."""
    scorer = make_lexicon_scorer(read_lexicon(spark, data_dir))
    return facts.fact_reviews(read_raw(spark, data_dir, REVIEWS), scorer)


def fact_reviews_numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standalone review fact, with a serial id and a Unix timestamp."""
    scorer = make_lexicon_scorer(read_lexicon(spark, data_dir))
    return facts.build_standalone_review_fact(
        read_raw(spark, data_dir, REVIEWS), scorer
    )


def review_sentiment_external_scorer(
    spark: SparkSession,
    data_dir: str,
    make_analyser: Callable[[], Analyser] | None = None,
) -> DataFrame:
    """Return the review fact scored by a custom sentiment analyser, with 0 where it fails.

    Without an analyser, the built-in lexicon is used and no Python UDF runs.
    """
    scorer = (
        make_analyser_scorer(make_analyser)
        if make_analyser
        else score_by_everyday_words
    )
    return facts.fact_reviews(read_raw(spark, data_dir, REVIEWS), scorer)


def orders_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its restaurant, date, numeric distance and item count."""
    restaurants = materialize(dim_restaurant(spark, data_dir))
    return marts.orders_base(read_orders(spark, data_dir), restaurants)


def revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and average order value per day."""
    return marts.revenue_daily(read_orders(spark, data_dir))


def revenue_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per city and subzone."""
    return marts.revenue_by_area(
        read_orders(spark, data_dir), dim_restaurant(spark, data_dir)
    )


def order_status_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of orders per status."""
    return marts.order_status_ratio(read_orders(spark, data_dir))


def distance_items_dist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distance, item count and total for every order with a known distance."""
    return marts.distance_items_dist(read_orders(spark, data_dir))


def event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count app events per day and event name."""
    return marts.event_funnel(read_events(spark, data_dir))


def reviews_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and mean sentiment per score."""
    return marts.reviews_summary(fact_reviews(spark, data_dir))


def top_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all restaurants that have orders, ranked by revenue."""
    return marts.top_restaurants(
        read_orders(spark, data_dir), dim_restaurant(spark, data_dir)
    )


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent orders."""
    return reports.latest_raw_orders(read_raw(spark, data_dir, ORDERS))


def latest_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue for the 20 most recent days."""
    return reports.latest_daily_revenue(read_orders(spark, data_dir))


def top_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 areas by revenue."""
    return reports.top_areas(
        read_orders(spark, data_dir), dim_restaurant(spark, data_dir)
    )


def latest_distance_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distance, item count and total for 20 of the most recent orders."""
    return reports.latest_distance_items(read_orders(spark, data_dir))


def latest_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent daily event counts."""
    return reports.latest_event_counts(read_events(spark, data_dir))


def restaurant_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 restaurants by revenue."""
    restaurants = dim_restaurant(spark, data_dir)
    return reports.restaurant_leaderboard(read_orders(spark, data_dir), restaurants)
