"""Parquet table store with atomic multi-table commits.

Plain Parquet has no transactions, so every write goes to a new folder and a numbered JSON manifest
(a release) lists the folders that make up each table. Creating the manifest commits the change.
Until then readers see the previous release, and a failed job leaves only unreferenced folders.
Committed files are never modified or deleted. Concurrent writers are not supported.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, explode, lit, to_date, trunc

from starmart.model.tables import Table
from starmart.session import get_partition_grain
from starmart.sources.filesystem import Folder, OwnFolder
from starmart.sources.scratch import new_scratch_path, scratch_scope

_RELEASES_FOLDER = "_releases"
_PERIOD_COLUMN = "period"
_UNDATED_PERIOD = "undated"
# Number of candidate bloom filter sizes, halving from 1 MB. Each file uses the smallest that fits.
_BLOOM_FILTER_SIZES = 11
# Data folders are named <table>-<release number>-<unique suffix>.
_DATA_FOLDER_PATTERN = re.compile(r"\w+-(\d+)-[0-9a-f]{32}")


@dataclass
class Release:
    """A consistent snapshot of a store's tables.

    ``folders`` maps each table to its folders, relative to the store root. ``notes`` is metadata
    committed with them, so a job can record its progress atomically with the data. ``grain`` is set
    if the store was created with a single partition grain for all tables.
    """

    store: "TableStore"
    number: int
    grain: str | None
    folders: dict[str, list[str]]
    notes: dict[str, Any]

    def read(self, table: Table, periods: Collection[str] | None = None) -> DataFrame:
        """Read a table with its declared schema, optionally pruned to the given partitions."""
        folders = self.folders.get(table.name, [])
        if periods is not None:
            folders = [
                folder for folder in folders if _parse_folder_period(folder) in periods
            ]
        return self._read_folders(table, folders)

    def has(self, table: Table) -> bool:
        """Return whether the table has been written, even if it has no rows."""
        return table.name in self.folders

    def is_empty(self, table: Table) -> bool:
        """Return whether the table is known to be empty from the manifest alone."""
        return not self.folders.get(table.name)

    def period(self, table: Table, time_col: Column) -> Column:
        """Return the partition value for a timestamp: the first day of its period."""
        day = to_date(time_col)
        grain = self.grain or table.grain
        start = day if grain == "day" else trunc(day, grain)
        return coalesce(start.cast("string"), lit(_UNDATED_PERIOD))

    def periods_of(self, table: Table, df: DataFrame, *time_cols: Column) -> set[str]:
        """Collect the distinct partition values of ``df``. The date range bounds their number."""
        period_cols = (
            self.period(table, col) for col in time_cols or [table.dated_by()]
        )
        periods = df.select(explode(array(*period_cols))).distinct()
        return {row[0] for row in periods.collect()}

    def stored_periods(self, table: Table) -> set[str]:
        """Return the non-empty partitions of a date-partitioned table."""
        return set(map(_parse_folder_period, self.folders.get(table.name, [])))

    def periods_between(
        self, table: Table, first_day: date, last_day: date
    ) -> set[str]:
        """Return the stored partitions that may overlap the inclusive date range."""
        stored = self.stored_periods(table)
        first = max(
            (period for period in stored if period <= first_day.isoformat()), default=""
        )
        return {period for period in stored if first <= period <= last_day.isoformat()}

    def _read_folders(self, table: Table, folders: Collection[str]) -> DataFrame:
        paths = [(self.store.root / folder).path for folder in folders]
        df = self.store.spark.read.schema(table.schema).parquet(*paths)
        # limit(0) marks the relation as empty, which lets the optimizer eliminate joins with it.
        return df if paths else df.limit(0)


@dataclass
class Draft(Release):
    """An uncommitted release. It reads its own writes, which are invisible to other readers."""

    written: list[OwnFolder] = field(default_factory=list)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows, matching columns by name, and return them as read back from storage."""
        new_folders = self._write(table, df)
        self.folders[table.name] = self.folders.get(table.name, []) + new_folders
        return self._read_folders(table, new_folders)

    def replace(
        self, table: Table, df: DataFrame, periods: Collection[str] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given partitions of a date-partitioned table."""
        retained_folders = [
            folder
            for folder in self.folders.get(table.name, [])
            if periods is not None and _parse_folder_period(folder) not in periods
        ]
        self.folders[table.name] = retained_folders + self._write(table, df)

    def compact(self, table: Table) -> None:
        """Compact the small folders left by appends, skipping each partition's first folder.

        Only the columns of ``table`` are preserved, so it must include any metadata columns.
        """
        folders = self.folders.get(table.name, [])
        by_period = defaultdict(list)
        for folder in folders:
            by_period[_parse_folder_period(folder)].append(folder)
        to_compact = {
            folder
            for group in by_period.values()
            if len(group) > 2
            for folder in group[1:]
        }
        if to_compact:
            self.folders[table.name] = [
                folder for folder in folders if folder not in to_compact
            ]
            self.append(table, self._read_folders(table, to_compact))

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        target = self.store.root.new_child(f"{table.name}-{self.number:06d}")
        self.written.append(target)
        df = df.selectExpr(
            *(f"CAST(`{c.name}` AS {c.data_type}) AS `{c.name}`" for c in table.columns)
        )
        partition_cols = [_PERIOD_COLUMN] if table.dated_by else []
        if table.dated_by:
            # Rebalance so that each task writes few partitions and oversized ones are split.
            period = self.period(table, table.dated_by())
            df = df.withColumn(_PERIOD_COLUMN, period).hint("rebalance", _PERIOD_COLUMN)
        if table.sorted_by:
            df = df.sortWithinPartitions(*partition_cols, *table.sorted_by)
        writer = df.write.options(**_bloom_filter_options(table))
        writer.parquet(target.path, partitionBy=partition_cols)
        name = target.path.rpartition("/")[2]
        return (
            [f"{name}/{period}" for period in target.names()]
            if partition_cols
            else [name]
        )


class TableStore:
    """Versioned tables under one root folder. ``on_publish`` is called with each new release."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_publish: Callable[[Release], None] | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, path).qualified()
        self._on_publish = on_publish

    def current(self) -> Release:
        """Return the latest release, or an empty one if nothing has been committed."""
        releases_dir = self.root / _RELEASES_FOLDER
        # Release numbers are contiguous, so exponential search avoids listing a long history.
        number, step = 0, 1
        while step:
            exists = (releases_dir / _format_release_filename(number + step)).exists()
            number, step = (number + step, step * 2) if exists else (number, step // 2)
        if number == 0:
            return Release(self, 0, get_partition_grain(self.spark), {}, {})
        return Release(
            self, **json.loads(releases_dir.read_text(_format_release_filename(number)))
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table from the latest release. Use ``current`` to read several consistently."""
        return self.current().read(table)

    @contextmanager
    def change(self) -> Iterator[Draft]:
        """Yield a draft that is committed on exit, or rolled back if the block raises.

        The block's scratch data is removed in both cases.
        """
        base = self.current()
        draft = Draft(self, base.number + 1, base.grain, base.folders, base.notes)
        try:
            with scratch_scope(self.spark):
                yield draft
        except Exception:
            for folder in draft.written:
                folder.remove()
            raise
        manifest = {
            name: getattr(draft, name)
            for name in ("number", "grain", "folders", "notes")
        }
        (self.root / _RELEASES_FOLDER).create_text(
            _format_release_filename(draft.number), json.dumps(manifest)
        )
        if self._on_publish:
            self._on_publish(draft)

    def unused_paths(self) -> list[str]:
        """List superseded and orphaned folders for a retention job to expire.

        Excludes anything the store didn't write and anything an open draft may still be writing.
        """
        release = self.current()
        used = {folder for folders in release.folders.values() for folder in folders}
        used_parents = {folder.partition("/")[0] for folder in used} - used
        data_dirs = {
            name
            for name in self.root.names()
            if (match := _DATA_FOLDER_PATTERN.fullmatch(name))
            and int(match[1]) <= release.number
        }
        partition_dirs = {
            f"{name}/{child}"
            for name in used_parents
            for child in (self.root / name).names()
        }
        return [
            (self.root / folder).path
            for folder in sorted((data_dirs | partition_dirs) - used_parents - used)
        ]


def create_scratch_store(spark: SparkSession) -> TableStore:
    """Create an empty store in the scratch folder for trial runs."""
    return TableStore(spark, new_scratch_path(spark, "store"))


def _format_release_filename(number: int) -> str:
    return f"{number:012d}.json"


def _parse_folder_period(folder: str) -> str:
    return folder.partition(f"/{_PERIOD_COLUMN}=")[2]


def _bloom_filter_options(table: Table) -> dict[str, bool | int]:
    options = {}
    for name in table.bloom_filters:
        options[f"parquet.bloom.filter.enabled#{name}"] = True
        options[f"parquet.bloom.filter.candidates.number#{name}"] = _BLOOM_FILTER_SIZES
    return options | {"parquet.bloom.filter.adaptive.enabled": True} if options else {}
