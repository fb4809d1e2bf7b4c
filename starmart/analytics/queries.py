"""Entry points that run the analytics queries on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import (
    customers,
    dishes,
    estimates,
    products,
    respondents,
    restaurants,
    reviews,
    sales,
    sessions,
)
from starmart.model.layouts import ORDERS
from starmart.plans.inputs import read_orders, read_responses, read_timed_events
from starmart.plans.queries import dim_restaurant, fact_reviews
from starmart.sources.raw import read_raw
from starmart.sources.scratch import materialize
from starmart.sources.store import create_scratch_store


def revenue_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly orders, customers and revenue by subzone, by city and overall."""
    restaurant_dim = materialize(dim_restaurant(spark, data_dir))
    return sales.revenue_area_rollup(read_orders(spark, data_dir), restaurant_dim)


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and kitchen time by city, weekday and hour for staff planning."""
    return sales.weekday_hour_demand(
        read_orders(spark, data_dir), dim_restaurant(spark, data_dir)
    )


def distance_items_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin orders by delivery distance and item count."""
    return sales.distance_items_histogram(read_orders(spark, data_dir))


def cancellation_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed orders and their costs by restaurant and cancellation reason."""
    return sales.cancellation_losses(read_orders(spark, data_dir))


def restaurant_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, trailing 7-day, prior 7-day and cumulative revenue per restaurant."""
    return restaurants.rolling_revenue(read_orders(spark, data_dir))


def top_restaurants_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three restaurants by revenue in each area."""
    return restaurants.top_per_area(
        read_orders(spark, data_dir), dim_restaurant(spark, data_dir)
    )


def kitchen_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50 and p90 of kitchen time and rider wait time per restaurant."""
    return restaurants.duration_percentiles(read_orders(spark, data_dir))


def dim_restaurant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of name and area changes, which ``dim_restaurant`` omits."""
    return restaurants.build_scd2_history(read_orders(spark, data_dir))


def revenue_by_area_as_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by each restaurant's area as of the order date."""
    orders = read_orders(spark, data_dir)
    return restaurants.revenue_by_area_as_ordered(
        orders, restaurants.build_scd2_history(orders)
    )


def restaurant_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group restaurant ids that refer to the same business."""
    return restaurants.resolve_identities(read_raw(spark, data_dir, ORDERS))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer on recency, frequency and monetary value."""
    return customers.rfm_scores(read_orders(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new customers."""
    return customers.cohort_retention(read_orders(spark, data_dir))


def discount_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate discount cost, acquired customers and revenue by month and offer."""
    return customers.discount_usage(read_orders(spark, data_dir))


def dish_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each restaurant's dishes by quantity sold."""
    return dishes.dish_sales(read_orders(spark, data_dir))


def frequent_dish_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dishes that are frequently ordered together, as candidates for set meals."""
    return dishes.frequent_dish_sets(read_orders(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per app session."""
    return sessions.session_summary(read_timed_events(spark, data_dir))


def session_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily session funnel from view to cart to purchase."""
    return sessions.conversion_funnel(read_timed_events(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between event types, including session exits."""
    return sessions.event_transitions(read_timed_events(spark, data_dir))


def product_cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, carts, abandoned carts, purchases and revenue per app product."""
    return products.cart_conversion(read_timed_events(spark, data_dir))


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of app products over the navigation graph."""
    return products.navigation_rank(read_timed_events(spark, data_dir))


def review_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review volume, new reviewers, scores and sentiment by month."""
    return reviews.monthly_trend(fact_reviews(spark, data_dir))


def review_sentiment_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews whose text sentiment contradicts their score, for moderation."""
    return reviews.sentiment_mismatches(fact_reviews(spark, data_dir))


def survey_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize survey responses by occupation and age band."""
    return respondents.segment_summary(read_responses(spark, data_dir))


def survey_rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate survey answers with restaurant and delivery ratings."""
    return respondents.rating_correlations(read_responses(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users from stored daily sketches."""
    with create_scratch_store(spark).change() as transaction:
        sketches = estimates.daily_user_sketches(read_timed_events(spark, data_dir))
        transaction.replace(estimates.DAILY_USER_SKETCHES, sketches)
    return estimates.active_users(transaction.read(estimates.DAILY_USER_SKETCHES))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value by city and month."""
    restaurant_dim = materialize(dim_restaurant(spark, data_dir))
    return estimates.order_value_quantiles(read_orders(spark, data_dir), restaurant_dim)


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's most viewed app products without computing exact per-product counts."""
    return estimates.frequent_products(read_timed_events(spark, data_dir))
