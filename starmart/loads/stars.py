"""Full loads of a single subject, following the write-audit-publish pattern.

Tables are computed once and written to unpublished directories. Validation and the staging export
read those files, so the validated data is exactly the data that gets published.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from starmart.loads.warehouse import Subject, Warehouse
from starmart.model import tables
from starmart.model.tables import Table
from starmart.operators.sentiment import Scorer
from starmart.plans import dimensions, facts
from starmart.quality.constraints import (
    ConstraintViolationError,
    enforce_constraints,
    with_range_flag,
)
from starmart.session import run_in_parallel
from starmart.sources.exports import read_source
from starmart.sources.staging import export_staging
from starmart.sources.store import Draft

LOADED = "loaded"
REJECTED = "rejected"
FAILED = "failed"

log = logging.getLogger(__name__)

# Writes a table's new rows and returns a DataFrame backed by the written files.
_TableWriter = Callable[[Table, DataFrame], DataFrame]


@dataclass(frozen=True)
class LoadOptions:
    """Options for a full load.

    Attributes:
        staging_dir: Directory for CSV exports of the cleaned tables, even if the load is rejected.
        scorer: Sentiment scorer for reviews.
        not_null: Additional NOT NULL columns by table, e.g. ``{"dim_user": ["user_id"]}``.
        afresh: Truncate and recreate the tables first, regardless of the load's outcome.
        on_written: Callback invoked for each written table before it is published.
        check: Enforce constraints. If false, nothing is rejected and out-of-range numbers are
            treated as unparseable.
    """

    staging_dir: str | None = None
    scorer: Scorer | None = None
    not_null: Mapping[str, Sequence[str]] | None = None
    afresh: bool = False
    on_written: Callable[[Table], None] | None = None
    check: bool = True


@dataclass(frozen=True)
class LoadReport:
    """Result of a subject's load. ``violations`` holds violation counts by table and rule."""

    subject: Subject = field(repr=False)
    status: str
    rows_extracted: int = 0
    rows_loaded: Mapping[str, int] = field(default_factory=dict)
    violations: Mapping[str, Mapping[str, int]] = field(default_factory=dict)
    error: Exception | None = None

    def violation_count(self, table: Table, rule: str) -> int:
        """Return the number of violations of ``rule`` in ``table``."""
        return self.violations.get(table.name, {}).get(rule, 0)


def load_subject(
    warehouse: Warehouse,
    subject: Subject,
    source: DataFrame | str,
    options: LoadOptions = LoadOptions(),
    notes: Mapping[str, Any] | None = None,
) -> LoadReport:
    """Atomically replace a subject's tables from raw records, a raw table or CSV files.

    A duplicate key or an oversize value rejects the whole load and keeps the existing tables;
    nothing is deduplicated or truncated. ``notes`` replaces the previous release's metadata.
    """
    warehouse.create([subject], options.afresh)
    try:
        with warehouse.store(subject).change() as draft:
            raw = read_source(warehouse.spark, source, subject.layout)
            rows_extracted = raw.count()
            # Start from an empty draft so that summaries of the old tables are dropped too.
            draft.folders.clear()
            table_dfs = _write_tables(draft, subject, raw, options)
            _stage_and_validate(warehouse, table_dfs, options)
            draft.notes = {**(notes or {}), "rows_extracted": rows_extracted}
    except ConstraintViolationError as exc:
        log.warning("%s: rejected because of %s", subject.name, exc.violations)
        return LoadReport(subject, REJECTED, rows_extracted, violations=exc.violations)
    rows_loaded = warehouse.row_counts([subject])
    log.info(
        "%s: extracted %d records and loaded %s",
        subject.name,
        rows_extracted,
        rows_loaded,
    )
    return LoadReport(subject, LOADED, rows_extracted, rows_loaded)


def _write_tables(
    draft: Draft, subject: Subject, raw: DataFrame, options: LoadOptions
) -> dict[Table, DataFrame]:
    table_dfs = {}

    def write(table: Table, df: DataFrame) -> DataFrame:
        table_dfs[table] = draft.append(with_range_flag(table, df), df)
        if options.on_written:
            options.on_written(table)
        return table_dfs[table]

    _BUILDERS[subject.name](raw, write, options)
    return table_dfs


def _stage_and_validate(
    warehouse: Warehouse, table_dfs: Mapping[Table, DataFrame], options: LoadOptions
) -> None:
    # dim_reviewer is not exported because it only duplicates a column of its fact table.
    exports = [
        partial(export_staging, df, table, options.staging_dir)
        for table, df in table_dfs.items()
        if options.staging_dir and table != tables.DIM_REVIEWER
    ]
    checks = (
        [partial(enforce_constraints, table_dfs, options.not_null)]
        if options.check
        else []
    )
    run_in_parallel(warehouse.spark, checks + exports)


def _build_survey(raw: DataFrame, write: _TableWriter, options: LoadOptions) -> None:
    write(tables.DIM_CUSTOMER, dimensions.dim_customer(raw, options.check))


def _build_orders(raw: DataFrame, write: _TableWriter, options: LoadOptions) -> None:
    run_in_parallel(
        raw.sparkSession,
        [
            lambda: write(tables.FACT_ORDERS, facts.fact_orders(raw, options.check)),
            lambda: write(tables.DIM_TIME, dimensions.dim_time(raw)),
            lambda: write(tables.DIM_RESTAURANT, dimensions.dim_restaurant(raw)),
            lambda: write(
                tables.DIM_CUSTOMER_ORDERS, dimensions.dim_customer_orders(raw)
            ),
        ],
    )


def _build_events(raw: DataFrame, write: _TableWriter, options: LoadOptions) -> None:
    users = write(tables.DIM_USER, dimensions.dim_user(raw))
    write(tables.FACT_APP_EVENTS, facts.fact_app_events(raw, users, options.check))


def _build_reviews(raw: DataFrame, write: _TableWriter, options: LoadOptions) -> None:
    if options.scorer is None:
        raise ValueError("Loading reviews needs a sentiment scorer in its options.")
    reviews = write(
        tables.FACT_REVIEWS, facts.fact_reviews(raw, options.scorer, options.check)
    )
    write(tables.DIM_REVIEWER, dimensions.dim_reviewer(reviews))


_BUILDERS = {
    "survey": _build_survey,
    "orders": _build_orders,
    "events": _build_events,
    "reviews": _build_reviews,
}
