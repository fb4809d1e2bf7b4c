"""App product analytics: cart conversion and navigation ranking."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    when,
)

from starmart.analytics.sessions import EVENT_ORDER, SESSION_KEY, filter_session_events
from starmart.functions.events import ADD_TO_CART, PRODUCT_VIEW, PURCHASE, is_event
from starmart.functions.measures import money_sum
from starmart.operators.graphs import page_rank
from starmart.operators.ordering import with_preceding_value
from starmart.sources.scratch import materialize


def cart_conversion(
    events: DataFrame, cart_timeout: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Aggregate views, carts, purchases, buyers and revenue per product.

    A cart is abandoned unless its user buys the product within ``cart_timeout``, in any session.
    """
    partition_keys = ["user_id", "productid"]
    events = events.dropna(subset=partition_keys)
    # In descending time order, with purchases before carts on ties, the preceding purchase is each
    # row's next purchase in time. This avoids a range join between carts and purchases.
    carts_and_purchases = with_preceding_value(
        events.filter(is_event(ADD_TO_CART, PURCHASE)).select(
            *partition_keys, *EVENT_ORDER, "event_name", "amount"
        ),
        partition_keys,
        [desc("event_time"), is_event(PURCHASE).desc(), "src_pos"],
        when(is_event(PURCHASE), col("event_time")),
        "next_purchase",
    )
    views = events.filter(is_event(PRODUCT_VIEW)).select("productid", "event_name")
    no_next_purchase = isnull("next_purchase")
    is_abandoned = no_next_purchase | (
        col("next_purchase") > col("event_time") + cart_timeout
    )
    return (
        carts_and_purchases.unionByName(views, allowMissingColumns=True)
        .groupBy("productid")
        .agg(
            count_if(is_event(PRODUCT_VIEW)).alias("views"),
            count_if(is_event(ADD_TO_CART)).alias("carts"),
            count_if(is_event(ADD_TO_CART) & is_abandoned).alias("abandoned_carts"),
            count_if(is_event(PURCHASE)).alias("purchases"),
            count_if(is_event(PURCHASE) & no_next_purchase).alias("buyers"),
            money_sum(when(is_event(PURCHASE), col("amount"))).alias("revenue"),
        )
    )


def navigation_rank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute product PageRank over transitions between consecutive product views in a session."""
    views = filter_session_events(events).filter(
        is_event(PRODUCT_VIEW) & col("productid").isNotNull()
    )
    transitions = with_preceding_value(
        views.select(*SESSION_KEY, *EVENT_ORDER, col("productid").alias("target")),
        SESSION_KEY,
        EVENT_ORDER,
        col("target"),
        "source",
    )
    edges = materialize(
        transitions.filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    in_weights = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    return (
        page_rank(edges, iterations)
        .join(in_weights, "node", "left")
        .select(
            col("node").alias("productid"),
            coalesce("moves_in", lit(0)).alias("moves_in"),
            col("rank").alias("nav_rank"),
        )
    )
