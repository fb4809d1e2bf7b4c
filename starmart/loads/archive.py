"""Archival of old facts and their dimension members to a second warehouse.

A subject's rows are published to the archive before they are deleted from the warehouse, so a
failure in between loses no data. Both releases record the same move ID. If a later run finds that
the IDs differ, after such a failure or a full reload, it skips rows that are already archived.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, to_date, when

from starmart.functions.measures import MONEY_SUM_TYPE, money_sum
from starmart.functions.times import to_review_time
from starmart.loads.event_batches import BATCHED_USERS
from starmart.loads.merging import delete_members, filter_new_rows
from starmart.loads.order_updates import VERSIONED_ORDERS
from starmart.loads.summaries import update_summaries
from starmart.loads.warehouse import (
    EVENTS_STAR,
    ORDERS_STAR,
    REVIEWS_STAR,
    Subject,
    Warehouse,
)
from starmart.model import tables
from starmart.model.tables import Table
from starmart.operators.frames import union_all
from starmart.session import run_in_parallel
from starmart.sources.scratch import materialize
from starmart.sources.store import Draft, Release

_LAST_MOVE = "last_archive_move"


class ArchiveKeyConflictError(Exception):
    """A surrogate key maps to a different member in the archive, e.g. after keys are reassigned."""


@dataclass(frozen=True)
class _StarSchema:
    """A fact table, its ``time`` expression, and its dimensions mapped to their join keys.

    The table definitions include the metadata columns stored in the warehouse.
    """

    subject: Subject
    fact: Table
    time: Callable[[], Column]
    dimensions: dict[Table, str]
    amount: str | None = None

    def plain(self, table: Table) -> Table:
        """Return the table definition without metadata columns, as stored in the archive."""
        return next(
            base_table
            for base_table in self.subject.tables
            if base_table.name == table.name
        )


_STAR_SCHEMAS = (
    _StarSchema(
        ORDERS_STAR,
        VERSIONED_ORDERS,
        tables.FACT_ORDERS.dated_by,
        {
            tables.DIM_RESTAURANT: "restaurant_id",
            tables.DIM_CUSTOMER_ORDERS: "customer_id",
            tables.DIM_TIME: "order_placed_at",
        },
        amount="total",
    ),
    _StarSchema(
        EVENTS_STAR,
        tables.FACT_APP_EVENTS,
        tables.FACT_APP_EVENTS.dated_by,
        {BATCHED_USERS: "user_sk"},
        amount="amount",
    ),
    _StarSchema(
        REVIEWS_STAR,
        tables.FACT_REVIEWS,
        lambda: to_review_time(col("time")),
        {tables.DIM_REVIEWER: "reviewer_id"},
    ),
)


def archive_old_facts(
    warehouse: Warehouse, archive: Warehouse, cutoff: date
) -> DataFrame:
    """Archive facts dated before ``cutoff`` and return per-table control totals for both stores.

    Facts without a parseable timestamp are retained. Every dimension member referenced by an
    archived fact is copied to the archive, and deleted from the warehouse if no remaining fact
    references it. Keys and values are unchanged.
    """
    if warehouse.root == archive.root:
        raise ValueError("The archive must be another folder than the warehouse.")

    def archive_and_summarize(star: _StarSchema) -> DataFrame:
        source = warehouse.store(star.subject)
        target = archive.store(star.subject)
        before = source.current()
        if (
            not _read_archive_candidates(before, star, cutoff)
            .filter("is_old")
            .isEmpty()
        ):
            # The inner context exits first, so the archive is published before the warehouse.
            with source.change() as warehouse_draft, target.change() as archive_draft:
                _archive_star(star, warehouse_draft, archive_draft, cutoff)
        return _compute_control_totals(star, before, source.current(), target.current())

    return union_all(
        run_in_parallel(
            warehouse.spark,
            [partial(archive_and_summarize, star) for star in _STAR_SCHEMAS],
        )
    )


def _get_periods_before_cutoff(
    release: Release, star: _StarSchema, cutoff: date
) -> set[str] | None:
    if star.fact.dated_by is None:
        return None
    return release.periods_between(star.fact, date.min, cutoff - timedelta(days=1))


def _read_archive_candidates(
    release: Release, star: _StarSchema, cutoff: date
) -> DataFrame:
    """Read the fact partitions that start before the cutoff and add an ``is_old`` flag."""
    facts = release.read(star.fact, _get_periods_before_cutoff(release, star, cutoff))
    return facts.withColumn("is_old", (to_date(star.time()) < cutoff).eqNullSafe(True))


def _archive_star(
    star: _StarSchema, warehouse_draft: Draft, archive_draft: Draft, cutoff: date
) -> None:
    facts = _read_archive_candidates(warehouse_draft, star, cutoff)
    archive_table = star.plain(star.fact)
    old_facts = facts_to_append = facts.filter("is_old").select(
        *archive_table.column_names
    )
    if archive_draft.notes.get(_LAST_MOVE) != warehouse_draft.notes.get(_LAST_MOVE):
        facts_to_append = old_facts.exceptAll(archive_draft.read(archive_table))
    archive_draft.notes[_LAST_MOVE] = warehouse_draft.notes[_LAST_MOVE] = (
        uuid.uuid4().hex
    )
    archive_draft.append(archive_table, facts_to_append)
    warehouse_draft.replace(
        star.fact,
        facts.filter("NOT is_old"),
        _get_periods_before_cutoff(warehouse_draft, star, cutoff),
    )
    if star.subject == ORDERS_STAR:
        update_summaries(warehouse_draft, entered=old_facts.limit(0), left=old_facts)

    def move_members(dimension: Table, join_key: str) -> None:
        referenced_members = materialize(
            warehouse_draft.read(dimension).join(
                old_facts.select(join_key).distinct(), join_key
            )
        )
        _archive_members(archive_draft, star.plain(dimension), referenced_members)
        retained_keys = warehouse_draft.read(star.fact).select(join_key).distinct()
        delete_members(
            warehouse_draft,
            dimension,
            referenced_members.join(retained_keys, join_key, "left_anti"),
        )

    run_in_parallel(
        old_facts.sparkSession,
        [partial(move_members, *entry) for entry in star.dimensions.items()],
    )


def _archive_members(
    archive_draft: Draft, dimension: Table, members: DataFrame
) -> None:
    members = members.select(*dimension.column_names)
    if dimension in (tables.DIM_USER, tables.DIM_TIME) and not archive_draft.is_empty(
        dimension
    ):
        existing_members = archive_draft.read(dimension)
        if (
            conflict := members.subtract(existing_members)
            .join(existing_members, [*dimension.key], "left_semi")
            .first()
        ):
            raise ArchiveKeyConflictError(
                f"The key of {conflict} is taken. Start a new archive."
            )
    archive_draft.append(dimension, filter_new_rows(archive_draft, dimension, members))


def _compute_control_totals(
    star: _StarSchema, before: Release, retained: Release, archived: Release
) -> DataFrame:
    def compute_table_totals(table: Table) -> DataFrame:
        has_amount = star.amount and table.name == star.fact.name
        amount = col(star.amount) if has_amount else lit(None).cast(MONEY_SUM_TYPE)
        releases = {"before": before, "kept": retained, "archived": archived}
        combined_df = union_all(
            release.read(table).select(lit(side).alias("side"), amount.alias("amount"))
            for side, release in releases.items()
        )
        return combined_df.select(
            lit(table.name).alias("table_name"),
            *(count_if(col("side") == side).alias(f"rows_{side}") for side in releases),
            *(
                money_sum(when(col("side") == side, col("amount"))).alias(
                    f"amount_{side}"
                )
                for side in ("kept", "archived")
            ),
        )

    return union_all(map(compute_table_totals, star.subject.tables))
