"""Row-level merge operations on stored tables. Only the affected partitions are touched."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.model.tables import Table
from starmart.operators.frames import any_of, null_safe_join
from starmart.sources.scratch import materialize
from starmart.sources.store import Draft


def upsert_rows(
    draft: Draft, table: Table, incoming: DataFrame, outgoing: DataFrame | None = None
) -> None:
    """Upsert ``incoming``, replacing rows with the same key in the same partition.

    ``outgoing`` identifies additional rows to delete by key and timestamp, such as the old version
    of a row that changed partition. Both inputs are read more than once and should be materialized.
    """
    incoming = incoming.select(*table.column_names)
    if draft.is_empty(table):
        draft.replace(table, incoming)
        return
    affected_df = (
        incoming
        if outgoing is None
        else outgoing.union(incoming.select(*outgoing.columns))
    )
    periods = _get_affected_periods(draft, table, affected_df)
    existing_df = draft.read(table, periods)
    unchanged_df = null_safe_join(
        existing_df, affected_df.select(*table.key), table.key, "left_anti"
    )
    draft.replace(table, unchanged_df.unionByName(incoming), periods)


def increment_totals(draft: Draft, table: Table, increments: DataFrame) -> None:
    """Add signed increments to an aggregate table and drop groups with no nonzero measure."""
    periods = None
    if table.dated_by and not draft.is_empty(table):
        increments = materialize(increments)
        periods = _get_affected_periods(draft, table, increments)
    measures = [name for name in table.column_names if name not in table.key]
    totals = (
        draft.read(table, periods)
        .unionByName(increments)
        .groupBy(*table.key)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .filter(any_of(col(name) != 0 for name in measures))
    )
    draft.replace(table, totals, periods)


def filter_new_rows(draft: Draft, table: Table, df: DataFrame) -> DataFrame:
    """Return the rows whose key is not yet stored. The key must determine a row's partition."""
    if draft.is_empty(table):
        return df
    df = materialize(df)
    existing_keys = draft.read(table, _get_affected_periods(draft, table, df)).select(
        *table.key
    )
    # An anti join can't broadcast its left side. Filter the existing keys with a semi join first,
    # which can broadcast a small batch and so avoids shuffling them.
    matched_keys = null_safe_join(
        existing_keys, df.select(*table.key), table.key, "left_semi"
    )
    return null_safe_join(df, matched_keys, table.key, "left_anti")


def delete_members(draft: Draft, dimension: Table, members: DataFrame) -> None:
    """Delete dimension members and record the count so that surrogate keys are never reused."""
    keys = materialize(members.select(*dimension.key))
    draft.replace(
        dimension, draft.read(dimension).join(keys, [*dimension.key], "left_anti")
    )
    draft.notes[f"retired_from_{dimension.name}"] = (
        get_deleted_member_count(draft, dimension) + keys.count()
    )


def get_deleted_member_count(draft: Draft, dimension: Table) -> int:
    """Return the number of members deleted from a dimension since its last full load."""
    return draft.notes.get(f"retired_from_{dimension.name}", 0)


def _get_affected_periods(draft: Draft, table: Table, df: DataFrame) -> set[str] | None:
    return draft.periods_of(table, df) if table.dated_by else None
