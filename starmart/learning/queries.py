"""Queries that train models on a folder of raw tables and apply them to a holdout period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from starmart.functions.orders import has_failed
from starmart.functions.times import to_review_time
from starmart.learning import (
    forecast,
    order_outcomes,
    recommendations,
    review_words,
    segments,
)
from starmart.model.layouts import REVIEWS
from starmart.plans.facts import get_valid_reviews
from starmart.plans.inputs import read_orders
from starmart.plans.queries import dim_customer, dim_restaurant
from starmart.sources.raw import read_lexicon, read_raw
from starmart.sources.scratch import materialize, new_scratch_path
from starmart.sources.store import create_scratch_store

HOLDOUT_FROM = date(2024, 3, 1)


def kitchen_time_model(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Predict kitchen times for holdout orders, to help dispatch riders on time."""
    orders = read_orders(spark, data_dir).filter(col("kpt_duration") > 0)
    predictions = _predict_holdout(orders, order_outcomes.KITCHEN_TIME, holdout_from)
    return predictions.select(
        "src_pos", "order_id", "restaurant_id", "kpt_duration", "predicted_minutes"
    )


def order_failure_risk(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Return the predicted failure probability and actual outcome of each holdout order."""
    orders = read_orders(spark, data_dir).withColumn(
        "failed", has_failed(col("order_status"))
    )
    predictions = _predict_holdout(orders, order_outcomes.FAILURE, holdout_from)
    return predictions.select("src_pos", "order_id", "restaurant_id", "failed", "risk")


def review_score_model(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Predict scores for holdout reviews from their summaries."""
    reviews = _rated_reviews(spark, data_dir).select(
        "reviewer_id", "score", "time", "summary"
    )
    is_holdout = to_date(to_review_time(col("time"))) >= holdout_from
    path = new_scratch_path(spark, "model")
    review_words.train_score_model(reviews.filter(~is_holdout), path)
    return review_words.predict_scores(reviews.filter(is_holdout), path)


def sentiment_lexicon_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn and save a lexicon from review scores, returning learned and known word polarities."""
    learned = materialize(
        review_words.learn_polarities(_rated_reviews(spark, data_dir))
    )
    with create_scratch_store(spark).change() as txn:
        txn.replace(review_words.LEARNED_LEXICON, learned)
    known = read_lexicon(spark, data_dir).withColumnRenamed(
        "polarity", "known_polarity"
    )
    return learned.join(known, "word", "left").select(
        "word", "reviews", "known_polarity", col("polarity").alias("learned_polarity")
    )


def survey_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster respondents into four segments by age, household and ordering habits.

    Also saves the cluster centroids.
    """
    segmented = segments.segment_respondents(dim_customer(spark, data_dir))
    with create_scratch_store(spark).change() as txn:
        txn.replace(segments.SEGMENT_CENTRES, segments.segment_centres(segmented))
    return segmented


def restaurant_recommendations(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Recommend five restaurants new to each customer, using orders before ``holdout_from``."""
    train_df = read_orders(spark, data_dir).filter(
        to_date("order_placed_at") < holdout_from
    )
    return recommendations.recommend_restaurants(train_df)


def city_revenue_forecast(
    spark: SparkSession, data_dir: str, train_end: date = date(2024, 3, 17)
) -> DataFrame:
    """Return a two-week daily revenue forecast for each city, along with actual revenue."""
    orders = read_orders(spark, data_dir)
    restaurants = dim_restaurant(spark, data_dir)
    return forecast.forecast_city_revenue(orders, restaurants, train_end)


def _predict_holdout(
    orders: DataFrame, outcome: order_outcomes.Outcome, holdout_from: date
) -> DataFrame:
    is_holdout = to_date("order_placed_at") >= holdout_from
    path = new_scratch_path(orders.sparkSession, "model")
    order_outcomes.train(orders.filter(~is_holdout), outcome, path)
    return order_outcomes.predict(orders.filter(is_holdout), outcome, path)


def _rated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_words.filter_valid_scores(
        get_valid_reviews(read_raw(spark, data_dir, REVIEWS))
    )
