"""Run the streaming jobs over a folder of raw tables until all available data is processed.

Each query writes to a new scratch store and returns its output table.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.loads import summaries
from starmart.loads.order_updates import initialize_orders
from starmart.model.layouts import EVENTS, ORDER_UPDATES, ORDERS, REVIEWS
from starmart.model.tables import DIM_RESTAURANT
from starmart.operators.sentiment import make_lexicon_scorer
from starmart.plans.marts import date_and_name_sort_order
from starmart.plans.queries import dim_restaurant
from starmart.sources.raw import read_lexicon, read_raw
from starmart.sources.store import create_scratch_store
from starmart.streaming import carts, events, orders, reviews, visits
from starmart.streaming.runner import stream_raw, stream_uploads


def stream_event_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each valid clickstream upload exactly once and return the cleaned events."""
    store = create_scratch_store(spark)
    events.ingest_event_files(stream_uploads(spark, data_dir), store).awaitTermination()
    return store.read(events.INGESTED_EVENTS)


def stream_event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily event counts, including late events."""
    store = create_scratch_store(spark)
    events.keep_event_funnel(
        stream_raw(spark, data_dir, EVENTS), store
    ).awaitTermination()
    return store.read(events.EVENT_FUNNEL).orderBy(*date_and_name_sort_order())


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated hourly app activity, with late records counted separately."""
    store = create_scratch_store(spark)
    events.keep_hourly_activity(
        stream_raw(spark, data_dir, EVENTS), store
    ).awaitTermination()
    return store.read(events.HOURLY_ACTIVITY)


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's visits, split on inactivity gaps longer than 30 minutes."""
    store = create_scratch_store(spark)
    visits.keep_user_visits(
        stream_raw(spark, data_dir, EVENTS), store
    ).awaitTermination()
    return store.read(visits.VISITS)


def stream_cart_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every purchase with its attributed cart event, if any."""
    store = create_scratch_store(spark)
    carts.keep_cart_matches(
        stream_raw(spark, data_dir, EVENTS), store
    ).awaitTermination()
    return store.read(carts.MATCHES)


def stream_revenue_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per area by joining streamed orders to the restaurant dimension."""
    store = create_scratch_store(spark)
    with store.change() as draft:
        draft.replace(DIM_RESTAURANT, dim_restaurant(spark, data_dir))
    stream = stream_raw(spark, data_dir, ORDERS)
    orders.maintain_revenue_by_area(
        stream, dimensions=store, store=store
    ).awaitTermination()
    return store.read(orders.AREA_REVENUE)


def stream_order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of orders in each status after upserting a stream of updates."""
    store = create_scratch_store(spark)
    with store.change() as draft:
        initialize_orders(draft, read_raw(spark, data_dir, ORDERS))
        summaries.initialize_summary(draft, summaries.STATUS_TOTALS)
    orders.upsert_order_stream(
        stream_raw(spark, data_dir, ORDER_UPDATES), store
    ).awaitTermination()
    return summaries.read_status_shares(store.current())


def stream_reviews_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and mean sentiment per score, deduplicated across batches."""
    store = create_scratch_store(spark)
    scorer = make_lexicon_scorer(read_lexicon(spark, data_dir))
    stream = stream_raw(spark, data_dir, REVIEWS)
    reviews.maintain_reviews_summary(stream, scorer, store).awaitTermination()
    return reviews.read_reviews_summary(store.current())
