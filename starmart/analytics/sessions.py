"""App session analytics: summaries, conversion funnel and event transitions.

Sessions are keyed by user and session id, with events ordered by time and then source position.
``events`` holds typed events with ``user_id``, ``event_time`` and ``src_pos``. No function here
assumes a bounded session size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    struct,
    to_date,
    when,
)

from starmart.functions.events import ADD_TO_CART, PRODUCT_VIEW, PURCHASE, is_event
from starmart.functions.measures import money_sum, ratio
from starmart.functions.times import MICROS_PER_SECOND, micros_between
from starmart.operators.frames import filter_not_null
from starmart.operators.ordering import with_preceding_value
from starmart.operators.skew import lookup
from starmart.sources.scratch import materialize

SESSION_KEY = ("user_id", "sessionid")
EVENT_ORDER = ("event_time", "src_pos")


def filter_session_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null session id and user id."""
    return filter_not_null(events, "sessionid").filter(col("user_id").isNotNull())


def session_summary(events: DataFrame) -> DataFrame:
    """Summarize each session's time range, entry and exit events, distinct products and spend."""
    event_struct = struct(*EVENT_ORDER, "event_name")
    return (
        filter_session_events(events)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min(event_struct).alias("first"),
            F.max(event_struct).alias("last"),
            count("*").alias("events"),
            count_distinct("productid").alias("products"),
            money_sum(when(is_event(PURCHASE), col("amount"))).alias("amount"),
        )
        .select(
            *SESSION_KEY,
            col("first.event_time").alias("started_at"),
            col("last.event_time").alias("ended_at"),
            "events",
            "products",
            col("first.event_name").alias("first_event"),
            col("last.event_name").alias("last_event"),
            "amount",
        )
    )


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Count daily sessions at each funnel step: product view, add to cart, then purchase.

    A session converts if it has an add-to-cart event between its first view and its last purchase.
    """

    def event_sort_key(event_name: str) -> Column:
        return when(is_event(event_name), struct(*EVENT_ORDER))

    events = filter_session_events(events)
    sessions = materialize(
        events.groupBy(*SESSION_KEY).agg(
            to_date(F.min("event_time")).alias("session_date"),
            F.min(event_sort_key(PRODUCT_VIEW)).alias("first_view"),
            F.max(event_sort_key(ADD_TO_CART)).alias("last_cart"),
            F.max(event_sort_key(PURCHASE)).alias("last_purchase"),
        )
    )
    first_view = col("first_view")
    last_purchase = col("last_purchase")
    carts = events.filter(is_event(ADD_TO_CART)).withColumn(
        "cart", struct(*EVENT_ORDER)
    )
    daily_conversions = (
        lookup(carts, sessions.filter(first_view < last_purchase), SESSION_KEY)
        .filter(col("cart").between(first_view, last_purchase))
        .groupBy("session_date")
        .agg(count_distinct(*SESSION_KEY).alias("purchased"))
    )
    return (
        sessions.groupBy("session_date")
        .agg(
            count("*").alias("sessions"),
            count(first_view).alias("viewed"),
            count_if(col("last_cart") > first_view).alias("carted"),
        )
        .join(daily_conversions, "session_date", "left")
        .fillna(0, ["purchased"])
        .withColumn("conversion", ratio(col("purchased"), col("viewed")))
    )


def event_transitions(events: DataFrame) -> DataFrame:
    """Compute event transition counts and mean durations. A null ``to_event`` is a session exit."""
    named_events = filter_not_null(filter_session_events(events), "event_name")
    transitions = with_preceding_value(
        named_events.select(*SESSION_KEY, *EVENT_ORDER, "event_name"),
        SESSION_KEY,
        [desc(name) for name in EVENT_ORDER],
        struct("event_name", "event_time"),
        "next",
    )
    elapsed_micros = micros_between(col("event_time"), col("next.event_time"))
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_event"))
    return (
        transitions.groupBy(
            col("event_name").alias("from_event"),
            col("next.event_name").alias("to_event"),
        )
        .agg(count("*").alias("transitions"), avg(elapsed_micros).alias("avg_micros"))
        .select(
            "from_event",
            "to_event",
            "transitions",
            ratio(col("transitions"), total_outgoing).alias("share"),
            (col("avg_micros") / MICROS_PER_SECOND).alias("avg_seconds"),
        )
    )
