"""Attribute each purchase to its preceding add-to-cart event, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.events import ADD_TO_CART, PURCHASE, is_event
from starmart.loads.merging import upsert_rows
from starmart.model.tables import Table, make_columns
from starmart.operators.ordering import with_preceding_value
from starmart.operators.skew import skew_aware_semi_join
from starmart.plans.records import parse_timed_events
from starmart.sources.scratch import materialize
from starmart.sources.store import Draft, TableStore
from starmart.streaming.runner import start

ATTRIBUTION_WINDOW = timedelta(minutes=60)

_JOIN_KEYS = ["user_id", "productid"]

CARTS = Table(
    "cart_events",
    make_columns(user_id="string", productid="string", carted_at="timestamp_ntz"),
    dated_by=lambda: col("carted_at"),
)
MATCHES = Table(
    "purchase_matches",
    make_columns(
        src_pos="bigint",
        user_id="string",
        productid="string",
        purchased_at="timestamp_ntz",
        amount="decimal(10,2)",
        carted_at="timestamp_ntz",
    ),
    key=("src_pos",),
    dated_by=lambda: col("purchased_at"),
)


def keep_cart_matches(
    raw_events: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Match each purchase to the latest cart event for its user and product in the prior hour."""
    events = (
        parse_timed_events(raw_events)
        .dropna(subset=_JOIN_KEYS)
        .filter(is_event(ADD_TO_CART, PURCHASE))
    )
    stream = events.select("src_pos", *_JOIN_KEYS, "event_name", "event_time", "amount")
    return start("cart_matches", stream, store, _match_batch, every)


def _match_batch(draft: Draft, batch: DataFrame) -> None:
    batch = materialize(batch)
    carts = batch.filter(is_event(ADD_TO_CART)).withColumnRenamed(
        "event_time", "carted_at"
    )
    carts = carts.select(*CARTS.column_names)
    purchases = (
        batch.filter(is_event(PURCHASE))
        .withColumnRenamed("event_time", "purchased_at")
        .withColumn("carted_at", lit(None).cast("timestamp_ntz"))
        .select(*MATCHES.column_names)
    )
    if not draft.is_empty(MATCHES):
        stored_purchases = _read_match_candidates(
            draft, MATCHES, carts, "carted_at", ATTRIBUTION_WINDOW
        )
        rematched = _with_latest_cart(stored_purchases, carts)
        changed_matches = rematched.filter(
            ~col("carted_at").eqNullSafe(col("carted_before"))
        )
        upsert_rows(draft, MATCHES, materialize(changed_matches))

    candidate_carts = carts
    if not draft.is_empty(CARTS):
        stored_carts = _read_match_candidates(
            draft, CARTS, purchases, "purchased_at", -ATTRIBUTION_WINDOW
        )
        candidate_carts = carts.unionByName(stored_carts)
    draft.append(MATCHES, _with_latest_cart(purchases, candidate_carts))
    draft.append(CARTS, carts)


def _read_match_candidates(
    draft: Draft, table: Table, new_rows: DataFrame, time_col: str, offset: timedelta
) -> DataFrame:
    """Read stored rows sharing a join key with ``new_rows``, from partitions within ``offset``."""
    periods = draft.periods_of(table, new_rows, col(time_col), col(time_col) + offset)
    return skew_aware_semi_join(draft.read(table, periods), new_rows, _JOIN_KEYS)


def _with_latest_cart(purchases: DataFrame, carts: DataFrame) -> DataFrame:
    """Update ``carted_at`` if a later cart event matches; ``carted_before`` holds the old value."""
    timeline = purchases.unionByName(carts, allowMissingColumns=True).withColumnRenamed(
        "carted_at", "carted_before"
    )
    is_purchase = col("purchased_at").isNotNull()
    # Cart events have a null src_pos, so they sort before purchases with the same timestamp.
    ordered = with_preceding_value(
        materialize(timeline),
        _JOIN_KEYS,
        [coalesce("purchased_at", "carted_before"), "src_pos"],
        when(~is_purchase, col("carted_before")),
        "last_cart",
    )
    cart_in_window = when(
        col("last_cart") >= col("purchased_at") - ATTRIBUTION_WINDOW, col("last_cart")
    )
    return ordered.filter(is_purchase).withColumn(
        "carted_at", greatest("carted_before", cart_in_window)
    )
