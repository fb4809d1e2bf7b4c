"""Incremental loading of app event batches with stable user surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from starmart.loads.merging import get_deleted_member_count
from starmart.model.tables import DIM_USER, FACT_APP_EVENTS
from starmart.plans.dimensions import dim_user
from starmart.plans.facts import fact_app_events
from starmart.quality.constraints import enforce_constraints, with_range_flag
from starmart.sources.store import Release, TableStore

# ``first_batch`` is null for users written by a full load.
BATCHED_USERS = DIM_USER.extended(first_batch="int")


def append_event_batch(
    store: TableStore, raw_events: DataFrame, batch: int, check: bool = True
) -> bool:
    """Append a batch's new users and its events. Return False if the batch was already loaded.

    The batch number is published atomically with the rows, so each batch is stored exactly once
    even if a job fails midway. Earlier batches are not rewritten. With ``check``, a batch that
    violates a constraint raises ``ConstraintViolationError`` and nothing is appended.
    """
    if batch in store.current().notes.get("batches", []):
        return False
    with store.change() as draft:
        new_users = dim_user(
            raw_events, draft.read(DIM_USER), get_deleted_member_count(draft, DIM_USER)
        )
        draft.append(BATCHED_USERS, new_users.withColumn("first_batch", lit(batch)))
        users = draft.read(DIM_USER)
        events = fact_app_events(raw_events, users, flag_ranges=check)
        appended_events = draft.append(with_range_flag(FACT_APP_EVENTS, events), events)
        if check:
            enforce_constraints({DIM_USER: users, FACT_APP_EVENTS: appended_events})
        draft.notes.setdefault("batches", []).append(batch)
    return True


def count_events_per_user(release: Release) -> DataFrame:
    """Return every stored user with their first batch number and event count."""
    event_counts = (
        release.read(FACT_APP_EVENTS).groupBy("user_sk").agg(count("*").alias("events"))
    )
    return (
        release.read(BATCHED_USERS)
        .join(event_counts, "user_sk", "left")
        .fillna(0, ["events"])
    )
