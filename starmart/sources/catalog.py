"""Catalog registration for stored tables, so that SQL queries and views can read them.

The catalog updates one entry at a time, but a subject's tables must be published atomically. Each
table is therefore exposed as a view over external tables in a separate storage namespace, and all
of a subject's views select their release through a shared single-row switch view. Altering the
switch view publishes a release. The optimizer constant-folds the selection, so a query is planned
as if it read the active table directly.
"""

import hashlib
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starmart.model.tables import Table
from starmart.sources.store import Release

_EMPTY_FOLDER = "_empty"


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create a namespace if it does not exist."""
    clause = f" LOCATION {_quote_sql_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)}{clause}")


class CatalogGroup:
    """Catalog entries for tables that are published together. The entries own no data files."""

    def __init__(
        self, spark: SparkSession, namespace: str, name: str, tables: Sequence[Table]
    ):
        self._spark = spark
        self._namespace = namespace
        self._storage = f"{namespace}_storage"
        self._switch = f"{quoted(self._storage)}.{name}_release"
        self._tables = tables

    def publish(self, release: Release, location: str) -> None:
        """Publish a release under the tables' names, creating any missing catalog entries.

        Readers see one complete release after every statement, even if the job fails partway.
        ``location`` is the base path for the namespaces if they need to be created.
        """
        table_paths = {
            table: _build_location_glob(release, table) for table in self._tables
        }
        tag = hashlib.sha256(repr([*table_paths.values()]).encode()).hexdigest()[:16]
        active_tag = self._shown_tag()
        if active_tag == tag and all(
            self._exists(self._name(table)) for table in self._tables
        ):
            return
        if active_tag is None:
            create_namespace(self._spark, self._namespace, location)
            create_namespace(self._spark, self._storage, f"{location}_storage")
            self._define_view(self._switch, f"SELECT '{tag}' AS tag")
        (release.store.root / _EMPTY_FOLDER).create()
        for table, path in table_paths.items():
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._stored(table, tag)} ({table.schema})"
                f" USING parquet LOCATION {_quote_sql_literal(path)}"
            )
            self._define_view(
                self._name(table), self._choice(table, sorted({active_tag or tag, tag}))
            )
        if active_tag not in (None, tag):
            self._define_view(self._switch, f"SELECT '{tag}' AS tag")
            for table in self._tables:
                self._define_view(self._name(table), self._choice(table, [tag]))
                self._spark.sql(
                    f"DROP TABLE IF EXISTS {self._stored(table, active_tag)}"
                )

    def withdraw(self) -> None:
        """Drop all catalog entries so that the next release can use a different schema."""
        active_tag = self._shown_tag()
        for view in (*map(self._name, self._tables), self._switch):
            self._spark.sql(f"DROP VIEW IF EXISTS {view}")
        for table in self._tables if active_tag else ():
            self._spark.sql(f"DROP TABLE IF EXISTS {self._stored(table, active_tag)}")

    def _choice(self, table: Table, tags: Sequence[str]) -> str:
        """Build SQL that reads the table from whichever of ``tags`` the switch view selects."""
        active_tag_sql = f"(SELECT tag FROM {self._switch})"
        validated_tag_sql = (
            f"IF({active_tag_sql} IN ({', '.join(map(_quote_sql_literal, tags))}), {active_tag_sql},"
            " raise_error('A load was published while this query was planned. Run it again.'))"
        )
        return " UNION ALL ".join(
            f"SELECT * FROM {self._stored(table, tag)} WHERE {validated_tag_sql} = '{tag}'"
            for tag in tags
        )

    def _define_view(self, name: str, query: str) -> None:
        # Avoid CREATE OR REPLACE: it drops the view first, so a reader could find it missing.
        self._spark.sql(
            f"{'ALTER' if self._exists(name) else 'CREATE'} VIEW {name} AS {query}"
        )

    def _shown_tag(self) -> str | None:
        return (
            self._spark.table(self._switch).first()[0]
            if self._exists(self._switch)
            else None
        )

    def _exists(self, name: str) -> bool:
        return self._spark.catalog.tableExists(name)

    def _name(self, table: Table) -> str:
        return f"{quoted(self._namespace)}.{table.name}"

    def _stored(self, table: Table, tag: str) -> str:
        return f"{quoted(self._storage)}.{table.name}_{tag}"


def _build_location_glob(release: Release, table: Table) -> str:
    """Build a single glob that matches exactly the table's directories in the release."""
    partitions_by_prefix = defaultdict(list)
    for folder in release.folders.get(table.name) or [_EMPTY_FOLDER]:
        prefix, _, partition_value = folder.partition("=")
        partitions_by_prefix[prefix].append(partition_value)
    globs = [
        (
            f"{prefix}={_combine_globs(partition_values)}"
            if any(partition_values)
            else prefix
        )
        for prefix, partition_values in partitions_by_prefix.items()
    ]
    return (release.store.root / _combine_globs(globs)).path


def _combine_globs(globs: list[str]) -> str:
    return globs[0] if len(globs) == 1 else "{" + ",".join(globs) + "}"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
