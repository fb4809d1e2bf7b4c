"""Streaming jobs for orders and order updates."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from starmart.loads.merging import increment_totals
from starmart.loads.order_updates import upsert_orders
from starmart.loads.summaries import STATUS_TOTALS, initialize_summary
from starmart.model.tables import DIM_RESTAURANT, Table, make_columns
from starmart.plans import marts
from starmart.plans.records import complete_orders
from starmart.sources.store import Draft, TableStore
from starmart.streaming.runner import start

AREA_REVENUE = Table(
    "revenue_by_area_daily",
    make_columns(
        order_date="date",
        city="string",
        subzone="string",
        orders="bigint",
        revenue="decimal(20,2)",
    ),
    key=("order_date", "city", "subzone"),
    dated_by=lambda: col("order_date"),
)


def maintain_revenue_by_area(
    raw_orders: DataFrame,
    dimensions: TableStore,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily revenue per area.

    Each micro-batch joins to the latest committed restaurant dimension in ``dimensions``.
    Orders whose restaurant is not yet in the dimension are aggregated under a null area.
    """

    def increment_revenue(draft: Draft, orders: DataFrame) -> None:
        increments = (
            orders.groupBy("restaurant_id", marts.order_date())
            .agg(*marts.sales())
            .join(dimensions.read(DIM_RESTAURANT), "restaurant_id", "left")
            .groupBy(*AREA_REVENUE.key)
            .agg(*marts.sales_aggregates())
        )
        increment_totals(draft, AREA_REVENUE, increments)

    orders = complete_orders(raw_orders).select(
        "restaurant_id", "order_placed_at", "total"
    )
    return start("revenue_by_area", orders, store, increment_revenue, every)


def upsert_order_stream(
    raw_updates: DataFrame,
    store: TableStore,
    every: str | None = None,
    merge: Callable[[Draft, DataFrame], None] = upsert_orders,
) -> StreamingQuery:
    """Upsert updates into the order fact table in ``store`` and adjust the status totals.

    An older update never overwrites a newer one, even across batches. If the fact table is part
    of a star schema, pass ``merge_into_star`` as ``merge``.
    """

    def upsert_batch(draft: Draft, batch: DataFrame) -> None:
        initialize_summary(draft, STATUS_TOTALS)
        merge(draft, batch)

    return start("order_updates", raw_updates, store, upsert_batch, every)
