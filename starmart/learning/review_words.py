"""Learn a score model and sentiment lexicon from reviews with ``summary`` and ``score`` columns."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    avg,
    col,
    concat,
    count,
    posexplode,
    size,
    transform,
    when,
)

from starmart.functions.measures import clamp
from starmart.model.tables import Table, make_columns
from starmart.operators.frames import create_local_df
from starmart.operators.sentiment import NEGATION_FACTOR, tokenize_with_negation
from starmart.sources.scratch import materialize

LOWEST_SCORE = 1
HIGHEST_SCORE = 5

LEARNED_LEXICON = Table(
    "learned_lexicon", make_columns(word="string", polarity="double"), key=("word",)
)

_HASHED_WORDS = 2**16
# Shrinks polarities toward zero: a word used in this many reviews has its polarity halved.
_SHRINKAGE_REVIEWS = 3


def filter_valid_scores(reviews: DataFrame) -> DataFrame:
    """Return the reviews whose score is on the five-point scale."""
    return reviews.filter(col("score").between(LOWEST_SCORE, HIGHEST_SCORE))


def train_score_model(reviews: DataFrame, path: str) -> None:
    """Fit a ridge regression of score on summary words and save it to a new directory, ``path``."""
    # Add an empty review at each end of the scale so that the fit succeeds on empty input.
    priors = create_local_df(
        reviews.sparkSession,
        [("", LOWEST_SCORE), ("", HIGHEST_SCORE)],
        "summary string, score int",
    )
    # Duplicate summaries are common. Deduplicating and weighting by count gives the same fit.
    training_df = materialize(
        reviews.select("summary", "score")
        .union(priors)
        .groupBy("summary", "score")
        .count()
    )
    regression = LinearRegression(
        labelCol="score",
        weightCol="count",
        solver="l-bfgs",
        regParam=0.02,
        maxIter=30,
        tol=1e-3,
    )
    regression.fit(_vectorize(training_df)).save(path)


def predict_scores(reviews: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_score`` using the saved model, whose only input is the summary."""
    predictions = LinearRegressionModel.load(path).transform(_vectorize(reviews))
    score = clamp(col("prediction"), LOWEST_SCORE, HIGHEST_SCORE)
    return predictions.select(*reviews.columns, score.alias("predicted_score"))


def learn_polarities(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Return each frequent ``word`` with its ``reviews`` count and a ``polarity`` in [-1, 1].

    Polarity is a least-squares fit to the mean-centred review score. Negated words are weighted by
    the same factor that the scorer applies, so "not good" contributes to the estimate for "good".
    """
    reviews = materialize(reviews.select("summary", "score"))
    mean = reviews.select(avg("score")).scalar()
    normalized_score = (col("score") - mean) / ((HIGHEST_SCORE - LOWEST_SCORE) / 2)
    non_negated = array_distinct(
        F.filter("tokens", lambda token: ~token["negated"])["word"]
    )
    only_negated = array_except("tokens.word", "affirmed")
    factor = when(col("place") < col("affirmed_words"), 1.0).otherwise(NEGATION_FACTOR)
    polarity = F.sum(factor * col("excess")) / (
        F.sum(factor * factor) + _SHRINKAGE_REVIEWS
    )
    return (
        reviews.withColumn("tokens", tokenize_with_negation(col("summary")))
        .withColumn("affirmed", non_negated)
        .select(
            normalized_score.alias("excess"),
            size("affirmed").alias("affirmed_words"),
            posexplode(concat("affirmed", only_negated)).alias("place", "word"),
        )
        .groupBy("word")
        .agg(count("*").alias("reviews"), clamp(polarity, -1.0, 1.0).alias("polarity"))
        .filter(col("reviews") >= min_reviews)
    )


def _vectorize(reviews: DataFrame) -> DataFrame:
    """Add ``features`` by hashing the summary's words, treating negated words as separate terms."""
    terms = transform(
        tokenize_with_negation(col("summary")),
        lambda token: concat(
            when(token["negated"], "not ").otherwise(""), token["word"]
        ),
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_HASHED_WORDS, binary=True
    )
    return hasher.transform(reviews.withColumn("terms", terms))
