"""Streaming deduplication and sentiment scoring of product reviews."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.measures import ratio
from starmart.functions.times import to_review_time
from starmart.loads.merging import increment_totals, filter_new_rows
from starmart.model.layouts import REVIEWS
from starmart.model.tables import FACT_REVIEWS, Table, make_columns
from starmart.operators.sentiment import Scorer
from starmart.plans.records import parse_complete_records
from starmart.sources.store import Draft, Release, TableStore
from starmart.streaming.runner import start

# Duplicate reviews share a timestamp, so each new review is checked against only one partition.
STREAMED_REVIEWS = replace(
    FACT_REVIEWS.extended(score_text="string"),
    key=("reviewer_id", "score_text", "time", "summary"),
    dated_by=lambda: to_review_time(col("time")),
)
SCORE_TOTALS = Table(
    "review_score_totals",
    make_columns(score="int", reviews="bigint", sentiment="double"),
    key=("score",),
)


def maintain_reviews_summary(
    raw_reviews: DataFrame, scorer: Scorer, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Deduplicate reviews across all batches, score and append new ones, and update the totals."""

    def append_new_reviews(draft: Draft, batch: DataFrame) -> None:
        new_reviews = filter_new_rows(draft, STREAMED_REVIEWS, batch.distinct())
        appended = draft.append(STREAMED_REVIEWS, scorer(new_reviews, "summary"))
        increments = appended.groupBy("score").agg(
            count("*").alias("reviews"), F.sum("sentiment_score").alias("sentiment")
        )
        increment_totals(draft, SCORE_TOTALS, increments)

    valid_reviews = parse_complete_records(
        raw_reviews.withColumn("score_text", col("score")), REVIEWS
    )
    return start(
        "reviews",
        valid_reviews.select(*STREAMED_REVIEWS.key, "score"),
        store,
        append_new_reviews,
        every,
    )


def read_reviews_summary(release: Release) -> DataFrame:
    """Return the review count and mean sentiment per score."""
    avg_sentiment = ratio(col("sentiment"), col("reviews")).alias("avg_sentiment")
    return (
        release.read(SCORE_TOTALS)
        .select("score", "reviews", avg_sentiment)
        .orderBy("score")
    )
