"""Catalog views that expose the marts to SQL users and tools.

Views reference the warehouse tables by name rather than by path, so they reflect every reload.
Each returns the same rows as the corresponding function in ``marts``.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.measures import MONEY_SUM_TYPE
from starmart.functions.orders import (
    DISTANCE_NOISE_PATTERN,
    DISTANCE_TYPE,
    QUANTITY_SEPARATOR,
)
from starmart.functions.times import EVENT_TIME_PATTERN
from starmart.operators.frames import row_counts
from starmart.plans.marts import BASE_COLUMNS
from starmart.sources.catalog import create_namespace, quoted

# Listed in dependency order. A view can't detect hot keys, so restaurant skew is left to adaptive
# execution. AQE won't split a skewed join whose partitioning is reused by a later GROUP BY; the
# null-safe join condition prevents that reuse.
_VIEW_DEFINITIONS = {
    "v_orders_base": """
        WITH measured AS (
            SELECT *,
                   to_date(order_placed_at) AS order_date,
                   {distance_km} AS distance_km,
                   {items_count} AS items_count
            FROM {warehouse}.fact_orders
        ), restaurants(member_id, restaurant_name, subzone, city) AS (
            SELECT restaurant_id, restaurant_name, subzone, city FROM {warehouse}.dim_restaurant
        )
        SELECT {base_columns} FROM measured JOIN restaurants ON restaurant_id <=> member_id
    """,
    "v_revenue_daily": """
        SELECT order_date, {sales}, try_divide(double(sum(total)), count(total)) AS aov
        FROM {marts}.v_orders_base GROUP BY ALL ORDER BY order_date
    """,
    "v_revenue_by_area": """
        SELECT city, subzone, {sales} FROM {marts}.v_orders_base
        GROUP BY ALL ORDER BY revenue DESC NULLS FIRST, city NULLS LAST, subzone NULLS LAST
    """,
    "v_order_status_ratio": """
        WITH statuses AS (
            SELECT order_status, count(*) AS orders FROM {marts}.v_orders_base GROUP BY ALL
        )
        SELECT *, CAST(orders * 100BD / (SELECT sum(orders) FROM statuses) AS decimal(5,2)) AS pct
        FROM statuses ORDER BY orders DESC, order_status NULLS LAST
    """,
    "v_distance_items_dist": """
        SELECT order_date, distance_km, items_count, total
        FROM {marts}.v_orders_base WHERE distance_km IS NOT NULL
    """,
    "v_event_funnel": """
        SELECT event_name, to_date({event_time}) AS event_date, count(*) AS events
        FROM {warehouse}.fact_app_events
        GROUP BY ALL ORDER BY event_date NULLS LAST, event_name NULLS LAST
    """,
    "v_reviews_summary": """
        SELECT score, count(*) AS reviews, avg(sentiment_score) AS avg_sentiment
        FROM {warehouse}.fact_reviews GROUP BY ALL ORDER BY score
    """,
    "v_top_restaurants": """
        SELECT restaurant_id, restaurant_name, city, subzone, {sales} FROM {marts}.v_orders_base
        GROUP BY ALL ORDER BY revenue DESC NULLS FIRST, restaurant_id
    """,
}

_SQL_EXPRESSIONS = {
    "base_columns": ", ".join(BASE_COLUMNS),
    "sales": f"count(*) AS orders, CAST(sum(total) AS {MONEY_SUM_TYPE}) AS revenue",
    "distance_km": (
        f"try_cast(regexp_replace(distance, '{DISTANCE_NOISE_PATTERN}', '') AS {DISTANCE_TYPE})"
    ),
    "items_count": f"coalesce(regexp_count(items_in_order, '{QUANTITY_SEPARATOR}'), 0)",
    "event_time": (
        f"try_cast(regexp_extract(`timestamp`, r'{EVENT_TIME_PATTERN}', 1) AS timestamp_ntz)"
    ),
}

VIEW_NAMES = tuple(_VIEW_DEFINITIONS)


def publish_views(
    spark: SparkSession,
    warehouse: str = "dw",
    marts: str = "dw_mart",
    location: str | None = None,
) -> None:
    """Create or replace the views in the namespace ``marts``, over the tables in ``warehouse``.

    ``location`` is the directory of the mart namespace, used only if it has to be created.
    """
    create_namespace(spark, marts, location)
    for view, definition in _VIEW_DEFINITIONS.items():
        query = definition.format(
            warehouse=quoted(warehouse), marts=quoted(marts), **_SQL_EXPRESSIONS
        )
        spark.sql(f"CREATE OR REPLACE VIEW {quoted(marts)}.{view} AS {query}")


def count_view_rows(spark: SparkSession, marts: str = "dw_mart") -> DataFrame:
    """Count the rows in each published view, as a post-load smoke test."""
    views = {view: spark.table(f"{quoted(marts)}.{view}") for view in VIEW_NAMES}
    return row_counts(views, label="view")
