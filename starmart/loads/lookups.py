"""Fact table lookups that rely on the storage layout instead of indexes.

Time lookups use partition pruning. Orders are sorted by status and restaurant, so those filters
skip most Parquet pages, and a bloom filter skips row groups without the requested customer.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from starmart.model.tables import FACT_APP_EVENTS, FACT_ORDERS
from starmart.plans import reports
from starmart.sources.store import Release


def get_orders_between(release: Release, first_day: date, last_day: date) -> DataFrame:
    """Return the orders placed between ``first_day`` and ``last_day``, inclusive."""
    start = lit(first_day).cast("timestamp_ntz")
    end = lit(last_day + timedelta(days=1)).cast("timestamp_ntz")
    orders = release.read(
        FACT_ORDERS, release.periods_between(FACT_ORDERS, first_day, last_day)
    )
    return orders.filter(
        (col("order_placed_at") >= start) & (col("order_placed_at") < end)
    )


def get_orders_by_value(release: Release, column: str, value: str | None) -> DataFrame:
    """Return the orders with a given ``restaurant_id``, ``customer_id`` or ``order_status``."""
    return release.read(FACT_ORDERS).filter(col(column) == value)


def get_most_frequent_value(release: Release, column: str) -> str | None:
    """Return the ``column`` value with the most orders, breaking ties by the smallest value."""
    counts = release.read(FACT_ORDERS).groupBy(column).count()
    top_row = counts.orderBy(desc("count"), column).first()
    return top_row[column] if top_row else None


def latest_event_counts(release: Release, limit: int = 50) -> DataFrame:
    """Run ``reports.latest_event_counts`` on the latest partitions, widening the scan as needed."""
    # The partition for unparseable timestamps sorts first, matching the report's ordering.
    periods = sorted(release.stored_periods(FACT_APP_EVENTS), reverse=True)
    num_periods = 3
    while True:
        events = release.read(FACT_APP_EVENTS, periods[:num_periods])
        counts = reports.latest_event_counts(events, limit)
        if num_periods >= len(periods) or counts.count() == limit:
            return counts
        num_periods *= 2
