"""Test dimensions, facts and marts on small inputs with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from starmart.model.layouts import EVENTS, ORDERS, REVIEWS, SURVEY
from starmart.operators.frames import create_local_df
from starmart.operators.sentiment import make_lexicon_scorer
from starmart.plans import dimensions, facts, marts
from starmart.quality.losses import find_malformed_distances
from tests.oracle import assert_same_rows
from tests.samples import LEXICON, event, create_dataframe, order, response, review

TENTH = date(2024, 9, 10)
ELEVENTH = date(2024, 9, 11)


@pytest.fixture
def raw_orders(spark):
    columns = [
        "restaurant_id",
        "restaurant_name",
        "subzone",
        "city",
        "customer_id",
        "order_status",
    ]
    columns += ["order_placed_at", "distance_text", "items_in_order", "total"]
    lines = {
        "o1": "r1|Zest|North|Alba|a|Delivered|11:38 PM, September 10 2024|3km|2 x Dal, 1 x Tea|100",
        "o2": "r1| Basil |South|Alba|b|Rejected|11:38 PM, September 10 2024|<1km|1 x Soup|50.50",
        "o3": "r1|Basil|East|Alba|a|Delivered|09:05 AM, September 10 2024|||free",
        "o4": "r2|Clove|West|Brig|c|Delivered|12:00 AM, September 11 2024|2.5 KM|4 x Bun|",
        "o5": "r3|Dill|West|Brig|d|Delivered|unknown|1km|1 x Pie|70.00",
    }
    records = [
        order(key, **dict(zip(columns, line.split("|")))) for key, line in lines.items()
    ]
    return create_dataframe(spark, ORDERS, records)


def test_order_dimensions_are_built_from_all_records(raw_orders):
    assert_same_rows(
        dimensions.dim_restaurant(raw_orders).drop("city"),
        [("r1", "Basil", "South"), ("r2", "Clove", "West"), ("r3", "Dill", "West")],
    )
    expected_customers = [[f"ORD_{letter}"] for letter in "abcd"]
    assert_same_rows(dimensions.dim_customer_orders(raw_orders), expected_customers)
    assert_same_rows(
        dimensions.dim_time(raw_orders),
        [
            (
                1,
                datetime(2024, 9, 10, 23, 38),
                TENTH,
                "23:38:00",
                10,
                9,
                2024,
                "Tuesday",
            ),
            (2, datetime(2024, 9, 10, 9, 5), TENTH, "09:05:00", 10, 9, 2024, "Tuesday"),
            (3, datetime(2024, 9, 11), ELEVENTH, "00:00:00", 11, 9, 2024, "Wednesday"),
            (4, *[None] * 7),
        ],
    )


def test_order_marts(raw_orders):
    orders_df = facts.fact_orders(raw_orders)
    restaurants_df = dimensions.dim_restaurant(raw_orders)
    revenue = Decimal("150.50")
    expected_daily = [(TENTH, 3, revenue, 75.25), (ELEVENTH, 1, None, None)]
    assert_same_rows(marts.revenue_daily(orders_df), expected_daily, ordered=True)
    expected_areas = [("Brig", "West", 1, None), ("Alba", "South", 3, revenue)]
    assert_same_rows(
        marts.revenue_by_area(orders_df, restaurants_df), expected_areas, ordered=True
    )
    expected_statuses = [("Delivered", 3, 75), ("Rejected", 1, 25)]
    assert_same_rows(
        marts.order_status_ratio(orders_df), expected_statuses, ordered=True
    )
    ranking_df = marts.top_restaurants(orders_df, restaurants_df).select(
        "restaurant_id", "revenue"
    )
    assert_same_rows(ranking_df, [("r2", None), ("r1", revenue)], ordered=True)
    expected_distances = [
        (TENTH, 1, 1, 50.5),
        (ELEVENTH, 2.5, 1, None),
        (TENTH, 3, 2, 100),
    ]
    distances_df = marts.distance_items_dist(orders_df).orderBy("distance_km")
    assert_same_rows(distances_df, expected_distances, ordered=True)


def test_dropped_responses_leave_gaps_in_surrogate_keys(spark):
    records = [
        response(age="24.9", delivery_time="30.5"),
        response(age="old"),
        response(age="31"),
    ]
    customers_df = dimensions.dim_customer(create_dataframe(spark, SURVEY, records))
    actual_df = customers_df.select("customer_id", "age", "delivery_time")
    assert_same_rows(actual_df, [("CUS_1", 24, 31), ("CUS_3", 31, None)])


def test_events_keep_duplicates_and_map_null_users_to_one_key(spark):
    view = event("u9", event_type=" view ", product_id="p1")
    purchase = event("u2", session_id="x", event_type="purchase", amount="19.995")
    raw_df = create_dataframe(
        spark,
        EVENTS,
        [view, purchase, event("NA", product_id=" nan "), view, event(None)],
    )
    users_df = dimensions.dim_user(raw_df)
    assert_same_rows(users_df, [("CLK_U1", "u9"), ("CLK_U2", "u2"), ("CLK_U3", None)])
    assert_same_rows(
        facts.fact_app_events(raw_df, users_df).drop("timestamp", "outcome"),
        [
            *[("CLK_U1", 1, "view", "p1", None)] * 2,
            ("CLK_U2", None, "purchase", None, Decimal("20.00")),
            *[("CLK_U3", 1, "click", None, None)] * 2,
        ],
    )


def test_fact_reviews_drops_duplicate_and_incomplete_rows(spark):
    records = [
        review("A", "Good café", product_id="p1"),
        review("A", "Good café", product_id="p2"),
        review("B", "not good", score="1", review_time=""),
        review("B", "not good", score="1", review_time="NA"),
        review("C", None),
        review("A", "a box"),
    ]
    scorer = make_lexicon_scorer(create_dataframe(spark, "sentiment_lexicon", LEXICON))
    reviews_df = facts.fact_reviews(create_dataframe(spark, REVIEWS, records), scorer)
    assert_same_rows(dimensions.dim_reviewer(reviews_df), [["REV_A"], ["REV_B"]])
    assert_same_rows(
        marts.reviews_summary(reviews_df), [(1, 1, -0.375), (5, 2, 0.375)], ordered=True
    )


def test_reports_distances_that_are_not_plain_km_values(spark):
    expected_problems = {
        "approx. 3km": "other_text",
        "500 ft": "other_unit",
        "2 miles": "other_unit",
        "750\xa0m": "metres",
        "1-2km": "joined_digits",
        "<1km": "bound",
        "near": "unreadable",
    }
    rows = [[text] for text in (*expected_problems, "3km", " 2.5 KM", "4", None)]
    malformed_df = find_malformed_distances(
        create_local_df(spark, rows, "distance string")
    )
    assert (
        dict(malformed_df.select("distance", "problem").collect()) == expected_problems
    )
