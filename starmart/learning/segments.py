"""Segment survey respondents with k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
)

from starmart.model.tables import Table, make_columns
from starmart.session import run_in_parallel
from starmart.sources.scratch import materialize

FEATURE_COLUMNS = ("age", "family_size", "orders_placed", "order_value")

SEGMENT_CENTRES = Table(
    "segment_centres",
    make_columns(
        segment="int", responses="bigint", **dict.fromkeys(FEATURE_COLUMNS, "double")
    ),
    key=("segment",),
)


def segment_respondents(
    responses: DataFrame, k: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each ``customer_id`` with its features and ``segment``, numbered by centroid age.

    Features are standardized. k-means can converge to a poor local optimum, so it is run
    ``num_runs`` times with different seeds and the lowest-cost model is used.
    """
    responses = materialize(responses.select("customer_id", *FEATURE_COLUMNS))
    # MLlib fails if k exceeds the number of distinct points.
    k = responses.select(*FEATURE_COLUMNS).distinct().limit(k).count()
    if k < 2:
        return responses.withColumn("segment", lit(1))
    stats = responses.select(
        *(array(avg(c), stddev_pop(c)) for c in FEATURE_COLUMNS)
    ).first()
    scaled = [
        (col(c) - mean) / (std or 1.0) for c, (mean, std) in zip(FEATURE_COLUMNS, stats)
    ]
    features_df = responses.select(array_to_vector(array(*scaled)).alias("features"))
    jobs = [
        partial(KMeans(k=k, seed=seed, tol=1e-3).fit, features_df)
        for seed in range(num_runs)
    ]
    model = min(
        run_in_parallel(responses.sparkSession, jobs),
        key=lambda m: m.summary.trainingCost,
    )
    centres = sorted(centre.tolist() for centre in model.clusterCenters())
    return responses.withColumn("segment", _nearest_centre(scaled, centres))


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and feature means in the original, unscaled units."""
    return segmented.groupBy("segment").agg(
        count("*").alias("responses"),
        *(avg(name).alias(name) for name in FEATURE_COLUMNS)
    )


def _nearest_centre(point: list[Column], centres: list[list[float]]) -> Column:
    distances = array(
        *(sum((x - c) ** 2 for x, c in zip(point, centre)) for centre in centres)
    )
    return array_position(distances, array_min(distances)).cast("int")
