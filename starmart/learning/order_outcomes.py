"""Predict an order's kitchen time and failure risk from features available at order time.

Both models are linear in a few order features and a target encoding of the restaurant. The
encodings are stored in a lookup table rather than as coefficients, so model size is independent
of the number of restaurants.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    hour,
    lit,
    log,
    log1p,
    when,
)

from starmart.functions.measures import clamp
from starmart.functions.orders import distance_km, has_failed, items_count
from starmart.functions.text import fold_text
from starmart.operators.frames import create_local_df
from starmart.operators.skew import lookup
from starmart.sources.scratch import materialize

_CATEGORICAL_FEATURES = ("hour", "delivery")
_NUMERIC_FEATURES = ("log_km", "log_items", "log_bill", "track_record")
_HASHED_FEATURES = 512


@dataclass(frozen=True)
class Outcome:
    """Label definition and model configuration for a prediction target.

    ``prior_labels`` are added as rows with null features so that training succeeds on empty input.
    ``trust_orders`` controls smoothing: a restaurant with this many orders has its target encoding
    shrunk by half.
    """

    label: Callable[[], Column]
    estimator: Callable[[], Estimator]
    model_class: type
    prediction: Callable[[], Column]
    prior_labels: tuple[float, ...]
    trust_orders: int


# The log transform makes effects multiplicative and predictions positive. It is null for x <= 0.
KITCHEN_TIME = Outcome(
    label=lambda: log("kpt_duration"),
    estimator=lambda: LinearRegression(solver="normal", regParam=1e-3),
    model_class=LinearRegressionModel,
    prediction=lambda: exp(clamp(col("prediction"), -5.0, 20.0)).alias(
        "predicted_minutes"
    ),
    prior_labels=(math.log(15), math.log(25)),
    trust_orders=2,
)

FAILURE = Outcome(
    label=lambda: has_failed(col("order_status")).cast("double"),
    estimator=lambda: LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4),
    model_class=LogisticRegressionModel,
    prediction=lambda: vector_to_array(col("probability"))[1].alias("risk"),
    prior_labels=(0.0, 1.0),
    trust_orders=25,
)


def train(orders: DataFrame, outcome: Outcome, path: str) -> None:
    """Train a model on historical orders and save it to a new folder at ``path``."""
    spark = orders.sparkSession
    labelled = orders.select(
        "restaurant_id", *_features(), outcome.label().alias("label")
    )
    examples = materialize(labelled).filter(col("label").isNotNull())
    global_mean = examples.select(avg("label")).first()[0] or 0.0
    residual = col("label") - global_mean
    restaurant_stats = examples.groupBy("restaurant_id").agg(
        F.sum(residual).alias("excess"),
        (count("*") + outcome.trust_orders).alias("weight"),
    )
    restaurant_stats.write.parquet(f"{path}/track_records")

    # Use leave-one-out encoding so that an order's own label doesn't leak into its features.
    loo_encoding = (col("excess") - residual) / (col("weight") - 1)
    priors = create_local_df(
        spark, [[label] for label in outcome.prior_labels], "label double"
    )
    train_df = _with_target_encoding(examples, path, loo_encoding).unionByName(
        priors, allowMissingColumns=True
    )
    outcome.estimator().fit(_vectorize(train_df)).save(f"{path}/model")


def predict(orders: DataFrame, outcome: Outcome, path: str) -> DataFrame:
    """Add predictions from the saved model. Unseen restaurants are treated as average."""
    model = outcome.model_class.load(f"{path}/model")
    features_df = _with_target_encoding(
        orders.select("*", *_features()), path, col("excess") / col("weight")
    )
    return model.transform(_vectorize(features_df)).select(
        *orders.columns, outcome.prediction()
    )


def _features() -> list[Column]:
    """Build the feature columns. Numeric ones are null-imputed and log-scaled to damp outliers."""
    km = distance_km("distance")
    # Deliveries never reach 100 km, so treat values of 100 or more as metres.
    km = when(km >= 100, km / 1000).otherwise(km).cast("double")
    return [
        hour("order_placed_at").cast("string").alias("hour"),
        fold_text(col("delivery_type")).alias("delivery"),
        log1p(coalesce(km, lit(3.0))).alias("log_km"),
        log1p(items_count("items_in_order")).alias("log_items"),
        coalesce(log("bill_subtotal"), lit(6.0)).alias("log_bill"),
    ]


def _with_target_encoding(df: DataFrame, path: str, encoding: Column) -> DataFrame:
    reader = df.sparkSession.read.schema(
        "restaurant_id string, excess double, weight bigint"
    )
    joined = lookup(
        df, reader.parquet(f"{path}/track_records"), ["restaurant_id"], "left"
    )
    return joined.withColumn("track_record", coalesce(encoding, lit(0.0)))


def _vectorize(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=[*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES],
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
    )
    return hasher.transform(df)
