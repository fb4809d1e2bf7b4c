"""Warehouse storage: four independent subjects, each a set of tables published together."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.model import layouts, tables
from starmart.model.layouts import SourceLayout
from starmart.model.tables import Table
from starmart.operators.frames import row_counts
from starmart.sources.catalog import CatalogGroup
from starmart.sources.filesystem import Folder
from starmart.sources.store import Release, TableStore


@dataclass(frozen=True)
class Subject:
    """A subject area: a source and the tables built from it."""

    layout: SourceLayout
    tables: tuple[Table, ...]

    @property
    def name(self) -> str:
        """The subject name: ``survey``, ``orders``, ``events`` or ``reviews``."""
        return self.layout.subject


SURVEY_STAR = Subject(layouts.SURVEY, (tables.DIM_CUSTOMER,))
ORDERS_STAR = Subject(
    layouts.ORDERS,
    (
        tables.DIM_RESTAURANT,
        tables.DIM_CUSTOMER_ORDERS,
        tables.DIM_TIME,
        tables.FACT_ORDERS,
    ),
)
EVENTS_STAR = Subject(layouts.EVENTS, (tables.DIM_USER, tables.FACT_APP_EVENTS))
REVIEWS_STAR = Subject(layouts.REVIEWS, (tables.DIM_REVIEWER, tables.FACT_REVIEWS))
SUBJECTS = (SURVEY_STAR, ORDERS_STAR, EVENTS_STAR, REVIEWS_STAR)


class Warehouse:
    """A warehouse directory. If ``namespace`` is set, tables are registered in the SQL catalog."""

    def __init__(self, spark: SparkSession, path: str, namespace: str | None = None):
        self.spark = spark
        self.root = Folder(spark, path).qualified()
        self.namespace = namespace

    def store(self, subject: Subject) -> TableStore:
        """Return a subject's table store, which updates the catalog on every release."""
        path = (self.root / subject.name).path
        return TableStore(
            self.spark, path, lambda release: self._register(subject, release)
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table from the current release. The result is empty if it was never loaded."""
        return self.read_together(table)[0]

    def read_together(self, *requested: Table) -> list[DataFrame]:
        """Read tables of one subject from the same release, even during a concurrent publish."""
        (subject,) = (
            subject for subject in SUBJECTS if set(requested) <= set(subject.tables)
        )
        release = self.store(subject).current()
        return [release.read(table) for table in requested]

    def create(
        self, subjects: Iterable[Subject] = SUBJECTS, afresh: bool = False
    ) -> None:
        """Create the namespace and typed tables if they don't exist, preserving existing rows.

        Also repairs stale catalog entries that an interrupted job did not update to the latest
        release. If ``afresh`` is true, the tables are truncated and recreated.
        """
        for subject in subjects:
            store = self.store(subject)
            if not afresh:
                self._register(subject, store.current())
                continue
            with store.change() as draft:
                draft.folders.clear()
                draft.notes.clear()
                if self.namespace:
                    self._entries(subject).withdraw()

    def row_counts(self, subjects: Iterable[Subject] = SUBJECTS) -> dict[str, int]:
        """Return the row count of each published table, computed from storage."""
        dfs = {}
        for subject in subjects:
            release = self.store(subject).current()
            dfs |= {table.name: release.read(table) for table in subject.tables}
        return dict(row_counts(dfs).collect())

    def _register(self, subject: Subject, release: Release) -> None:
        if self.namespace:
            self._entries(subject).publish(release, (self.root / "_namespace").path)

    def _entries(self, subject: Subject) -> CatalogGroup:
        return CatalogGroup(self.spark, self.namespace, subject.name, subject.tables)
