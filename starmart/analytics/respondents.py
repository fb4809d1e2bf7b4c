"""Customer survey analytics. ``responses`` has the ``dim_customer`` schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    pmod,
    stddev_pop,
    try_divide,
    when,
)

from starmart.operators.frames import create_local_df

RATINGS = ("restaurant_rating", "delivery_rating")
FACTORS = (
    "age",
    "family_size",
    "orders_placed",
    "order_value",
    "delivery_time",
    "ease_convenience",
    "health_concern",
    "bad_experience",
    "more_offers_discount",
    "self_cooking",
    "late_delivery",
    "poor_hygiene",
)


def segment_summary(responses: DataFrame) -> DataFrame:
    """Summarize spending, ratings and complaints by occupation and ten-year age band."""
    age = col("age").cast("bigint")
    avg_cols = ("order_value", "orders_placed", *RATINGS, "health_concern")
    complaint_cols = ("late_delivery", "poor_hygiene")
    return responses.groupBy("occupation", (age - pmod(age, 10)).alias("age_band")).agg(
        count("*").alias("responses"),
        *(avg(name).alias(f"avg_{name}") for name in avg_cols),
        *(avg(col(name).cast("int")).alias(f"{name}_share") for name in complaint_cols),
    )


def rating_correlations(responses: DataFrame) -> DataFrame:
    """Return the Pearson correlation of each rating-factor pair, or null if either is constant."""
    numeric = responses.select(
        *(col(name).cast("double") for name in RATINGS + FACTORS)
    )
    # An all-null row affects no aggregate, but keeps every pair in the output for empty input.
    null_df = create_local_df(
        responses.sparkSession, [[None] * len(numeric.columns)], numeric.schema
    )
    answers = numeric.union(null_df).unpivot(
        list(RATINGS), list(FACTORS), "factor", "answer"
    )

    def pearson_corr(rating_col: str) -> Column:
        answer = col("answer")
        rating = when(answer.isNotNull(), col(rating_col))
        # Rounding error can give a constant column a nonzero variance, so compare min and max.
        both_vary = (F.min(answer) < F.max(answer)) & (F.min(rating) < F.max(rating))
        denom = stddev_pop(answer) * stddev_pop(rating)
        return when(both_vary, try_divide(covar_pop(answer, rating), denom)).alias(
            rating_col
        )

    return (
        answers.groupBy("factor")
        .agg(count("answer").alias("responses"), *map(pearson_corr, RATINGS))
        .unpivot(["factor", "responses"], list(RATINGS), "rating", "correlation")
        .select("rating", "factor", "responses", "correlation")
    )
