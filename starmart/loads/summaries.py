"""Incrementally maintained summary tables over the orders fact table.

A summary is initialized once from the full fact table. After that, every change to the fact table
updates the summary in the same release, without rescanning the fact table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starmart.functions.measures import money_sum, ratio
from starmart.loads.merging import increment_totals
from starmart.model.tables import FACT_ORDERS, Table, make_columns
from starmart.plans import marts
from starmart.sources.store import Draft, Release

# The order columns that the summaries depend on.
SUMMARY_INPUT_COLUMNS = ("order_placed_at", "order_status", "total")

# ``priced_orders`` counts orders with a non-null total, to distinguish zero revenue from null.
_MEASURES = make_columns(
    orders="bigint", priced_orders="bigint", revenue="decimal(20,2)"
)

DAILY_REVENUE = Table(
    "revenue_daily",
    make_columns(order_date="date") + _MEASURES,
    key=("order_date",),
    dated_by=lambda: col("order_date"),
)
STATUS_TOTALS = Table(
    "order_status_totals",
    make_columns(order_status="string") + _MEASURES,
    key=("order_status",),
)


def initialize_summary(draft: Draft, summary: Table) -> None:
    """Compute a summary from the stored fact table, unless the summary already exists."""
    if not draft.has(summary):
        draft.replace(
            summary,
            _aggregate_increments(summary, _to_signed_rows(draft.read(FACT_ORDERS), 1)),
        )


def update_summaries(
    draft: Draft, entered: DataFrame, left: DataFrame | None = None
) -> None:
    """Apply inserted (``entered``) and removed (``left``) orders to each initialized summary."""
    deltas = _to_signed_rows(entered, 1)
    if left is not None:
        deltas = deltas.union(_to_signed_rows(left, -1))
    for summary in filter(draft.has, (DAILY_REVENUE, STATUS_TOTALS)):
        increment_totals(draft, summary, _aggregate_increments(summary, deltas))


def read_daily_revenue(release: Release) -> DataFrame:
    """Read the daily revenue summary with the same columns as the mart."""
    aov = ratio(col("revenue"), col("priced_orders")).alias("aov")
    return release.read(DAILY_REVENUE).select(
        "order_date", "orders", _revenue_or_null(), aov
    )


def compare_daily_revenue(before: Release, after: Release) -> DataFrame:
    """Join a release's daily metrics with the order counts and revenue of an earlier release."""
    before_df = read_daily_revenue(before).select(
        "order_date",
        col("orders").alias("orders_before"),
        col("revenue").alias("revenue_before"),
    )
    comparison_df = read_daily_revenue(after).join(before_df, "order_date", "full")
    return comparison_df.fillna(0, ["orders", "orders_before"])


def read_status_shares(release: Release) -> DataFrame:
    """Return order count, revenue and percentage of orders per status from the stored totals."""
    totals = release.read(STATUS_TOTALS).select(
        "order_status", "orders", _revenue_or_null()
    )
    return marts.with_percent_of_orders(totals)


def _to_signed_rows(orders: DataFrame, sign: int) -> DataFrame:
    return orders.select(
        *SUMMARY_INPUT_COLUMNS, marts.order_date(), lit(sign).alias("sign")
    )


def _aggregate_increments(summary: Table, deltas: DataFrame) -> DataFrame:
    sign, total = col("sign"), col("total")
    return deltas.groupBy(*summary.key).agg(
        F.sum(sign).alias("orders"),
        F.sum(when(total.isNotNull(), sign).otherwise(0)).alias("priced_orders"),
        money_sum(when(sign > 0, total).otherwise(-total)).alias("revenue"),
    )


def _revenue_or_null() -> Column:
    return when(col("priced_orders") > 0, col("revenue")).alias("revenue")
