"""Product review trends and sentiment mismatches. ``reviews`` is the review fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from starmart.functions.measures import ratio
from starmart.functions.times import month_start, to_review_time
from starmart.operators.frames import prevent_filter_pushdown


def monthly_trend(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews, reviewers, new reviewers, mean score and mean sentiment by month."""
    month = month_start(to_review_time(col("time"))).alias("review_month")
    per_reviewer = reviews.groupBy("reviewer_id", month).agg(
        count("*").alias("reviews"),
        F.sum("score").alias("score"),
        F.sum("sentiment_score").alias("sentiment"),
    )
    first_month = F.min("review_month").over(Window.partitionBy("reviewer_id"))
    return (
        per_reviewer.withColumn("is_new", col("review_month") == first_month)
        .groupBy("review_month")
        .agg(
            F.sum("reviews").alias("reviews"),
            count("*").alias("reviewers"),
            count_if("is_new").alias("new_reviewers"),
            ratio(F.sum("score"), F.sum("reviews")).alias("avg_score"),
            ratio(F.sum("sentiment"), F.sum("reviews")).alias("avg_sentiment"),
        )
    )


def sentiment_mismatches(reviews: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Return high-score reviews with negative sentiment and low-score ones with positive."""
    score = col("score")
    sentiment = col("sentiment_score")
    mismatch = when((score >= 4) & (sentiment <= -threshold), "negative_text").when(
        (score <= 2) & (sentiment >= threshold), "positive_text"
    )
    labelled = prevent_filter_pushdown(reviews, "sentiment_score").withColumn(
        "mismatch", mismatch
    )
    return labelled.filter(col("mismatch").isNotNull())
