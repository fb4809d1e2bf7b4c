"""Test model accuracy on holdout dates and output validity on edge-case or empty data."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from starmart.learning import queries
from starmart.learning.recommendations import recommend_restaurants
from starmart.model.layouts import REVIEWS
from starmart.plans.inputs import read_orders
from tests import samples
from tests.oracle import assert_same_rows, sql_records

MARCH_START = date(2024, 3, 1)
MARCH_START_EPOCH_SECONDS = 1709251200


@pytest.fixture(scope="module")
def orders(large_dir) -> pd.DataFrame:
    orders_pdf = pd.DataFrame(sql_records("located_orders", large_dir))
    return orders_pdf.astype({"total": float, "kpt_duration": float})


@pytest.fixture(scope="module")
def untrained_dir(tmp_path_factory) -> str:
    """Write a dataset with rows to score but no training data."""
    return samples.write_tables(
        tmp_path_factory.mktemp("untrained"),
        raw_orders=[samples.order("o1", kpt_duration="12")],
        raw_reviews=[
            samples.review(
                "A", review_time=str(MARCH_START_EPOCH_SECONDS), review_text="fine jam"
            )
        ],
        raw_survey=[samples.response(), samples.response(), samples.response(age="40")],
    )


@pytest.fixture(params=["awkward_dir", "untrained_dir", "empty_dir"])
def odd_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_kitchen_time_model_beats_median_baseline(spark, large_dir, orders):
    result = queries.kitchen_time_model(spark, large_dir).toPandas()
    actual = result.kpt_duration.astype(float)
    median = orders.kpt_duration[
        (orders.order_date < MARCH_START) & (orders.kpt_duration > 0)
    ].median()
    relative_mae = (result.predicted_minutes - actual).abs().mean() / (
        median - actual
    ).abs().mean()
    assert relative_mae <= 0.8


def test_failure_risk_ranks_failed_orders_higher(spark, large_dir):
    result = queries.order_failure_risk(spark, large_dir).toPandas()
    positives = result.failed.sum()
    negatives = (~result.failed).sum()
    u_statistic = (
        result.risk.rank()[result.failed].sum() - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) >= 0.65
    assert result.risk.mean() == pytest.approx(result.failed.mean(), abs=0.02)


def test_every_holdout_order_gets_a_prediction(spark, odd_dir):
    holdout = [
        o
        for o in sql_records("complete_orders", odd_dir)
        if o["order_date"] >= MARCH_START
    ]
    risks = queries.order_failure_risk(spark, odd_dir).collect()
    assert sorted(row["src_pos"] for row in risks) == sorted(
        o["src_pos"] for o in holdout
    )
    assert all(0 <= row["risk"] <= 1 for row in risks)
    kitchen_times = queries.kitchen_time_model(spark, odd_dir).collect()
    expected_positions = [o["src_pos"] for o in holdout if (o["kpt_duration"] or 0) > 0]
    assert sorted(row["src_pos"] for row in kitchen_times) == sorted(expected_positions)
    assert all(0 < row["predicted_minutes"] < math.inf for row in kitchen_times)


@pytest.mark.parametrize(
    "query", [queries.kitchen_time_model, queries.order_failure_risk]
)
def test_order_predictions_have_no_target_leakage(spark, tmp_path, query):
    train_orders = [
        samples.order(
            f"o{n}", order_placed_at="1:00 PM, May 1 2023", kpt_duration=f"1{n}"
        )
        for n in range(9)
    ]
    predictions = []
    for status, minutes in (("Delivered", "5"), ("Rejected", "90")):
        outcome = {
            "order_status": status,
            "kpt_duration": minutes,
            "rider_wait_time": minutes,
        }
        holdout = samples.order("o9", **outcome)
        data_dir = samples.write_tables(
            tmp_path / status, raw_orders=[*train_orders, holdout]
        )
        predictions.append(query(spark, data_dir).first()[-1])
    assert predictions[0] == pytest.approx(predictions[1])


def test_learned_polarities_match_sign_of_strong_known_polarities(spark, large_dir):
    lexicon = queries.sentiment_lexicon_learning(spark, large_dir).toPandas()
    polar_words = lexicon[
        (lexicon.reviews >= 30) & (lexicon.known_polarity.abs() >= 0.5)
    ]
    assert (
        polar_words.known_polarity * polar_words.learned_polarity > 0
    ).mean() >= 0.85


def test_customer_segments_form_compact_clusters(spark, large_dir):
    result = queries.survey_customer_segments(spark, large_dir).toPandas()
    features = result[["age", "family_size", "orders_placed", "order_value"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(result.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(result)), result.segment - 1]
    assert list(centroids.index) == [1, 2, 3, 4]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.5 * scaled_features.size


def restaurants_by_customer(pairs) -> dict[str, set[str]]:
    grouped = defaultdict(set)
    for customer, restaurant in pairs:
        grouped[customer].add(restaurant)
    return dict(grouped)


def test_recommendations_beat_popularity_baseline(spark, large_dir, orders):
    pairs = orders[["customer_id", "restaurant_id"]]
    train = restaurants_by_customer(pairs[orders.order_date < MARCH_START].to_numpy())
    holdout = restaurants_by_customer(
        pairs[orders.order_date >= MARCH_START].to_numpy()
    )
    result_df = queries.restaurant_recommendations(spark, large_dir).drop("pick_rank")
    recommendations = restaurants_by_customer(result_df.collect())
    popularity = Counter(
        restaurant for restaurants in train.values() for restaurant in restaurants
    )
    ranking = sorted(
        popularity, key=lambda restaurant: (-popularity[restaurant], restaurant)
    )

    model_hits = baseline_hits = 0
    for customer in train.keys() & holdout.keys():
        candidates = [
            restaurant for restaurant in ranking if restaurant not in train[customer]
        ]
        model_hits += bool(holdout[customer] & recommendations[customer])
        baseline_hits += bool(holdout[customer] & set(candidates[:5]))
    assert model_hits > baseline_hits


@pytest.mark.parametrize("picks", [5, 25])
def test_every_customer_gets_top_k_unseen_restaurants(
    spark, either_size, awkward_dir, picks
):
    records = sql_records("complete_orders", awkward_dir)
    history = restaurants_by_customer(
        (o["customer_id"], o["restaurant_id"]) for o in records
    )
    restaurants = set().union(*history.values())
    rows = recommend_restaurants(read_orders(spark, awkward_dir), picks).collect()
    for customer, seen in history.items():
        ranks = {
            row["restaurant_id"]: row["pick_rank"] for row in rows if row[0] == customer
        }
        assert ranks.keys() <= restaurants - seen
        assert sorted(ranks.values()) == list(
            range(1, min(picks, len(restaurants - seen)) + 1)
        )


def test_recommendations_are_empty_without_orders(spark, empty_dir):
    assert queries.restaurant_recommendations(spark, empty_dir).isEmpty()


def test_forecast_beats_city_mean_baseline(spark, large_dir, orders):
    result = queries.city_revenue_forecast(spark, large_dir).toPandas()
    train_orders = orders[orders.order_date <= date(2024, 3, 17)]
    num_days = (date(2024, 3, 17) - train_orders.order_date.min()).days + 1
    baseline = result.city.map(train_orders.groupby("city").total.sum() / num_days)
    actual = result.revenue.astype(float)
    assert (result.forecast - actual).abs().sum() <= 0.85 * (
        baseline - actual
    ).abs().sum()


def test_forecast_covers_fourteen_days_per_training_city(spark, odd_dir):
    records = [
        o for o in sql_records("located_orders", odd_dir) if o["city"] is not None
    ]
    revenue = defaultdict(lambda: Decimal("0.00"))
    for order in records:
        revenue[order["city"], order["order_date"]] += order["total"] or 0
    cities = {
        order["city"] for order in records if order["order_date"] <= date(2024, 3, 17)
    }
    days = [date(2024, 3, day) for day in range(18, 32)]
    rows = queries.city_revenue_forecast(spark, odd_dir).collect()
    expected = [(city, day, revenue[city, day]) for city in cities for day in days]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(0 <= row["forecast"] < math.inf for row in rows)


def test_forecast_uses_early_history_and_tolerates_outlier_date(spark, tmp_path):
    def make_orders(city: str, day: date, count: int) -> list[dict]:
        fields = {"order_placed_at": f"1:00 PM, {day:%B %d %Y}", "total": "500"}
        return [samples.order("o", restaurant_id=city, city=city, **fields)] * count

    days = [date(2024, 3, 17) - timedelta(offset) for offset in range(91)]
    records = [record for day in days[:70] for record in make_orders("busy", day, 400)]
    records += [record for day in days[70:] for record in make_orders("early", day, 1)]
    records += make_orders("busy", date(1970, 1, 1), 1)
    data_dir = samples.write_tables(tmp_path, raw_orders=records)
    forecast_df = queries.city_revenue_forecast(spark, data_dir)
    means = dict(forecast_df.groupBy("city").avg("forecast").collect())
    assert means["early"] > 0
    assert means["busy"] == pytest.approx(400 * 500, rel=0.05)
