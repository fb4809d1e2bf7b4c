"""The warehouse's six dimension and three fact tables, with constraints and storage layout."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import col

from starmart.functions.times import to_event_time
from starmart.model.fields import StoredColumn
from starmart.model.layouts import EVENTS, ORDERS, REVIEWS, SURVEY, SourceLayout


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    ``references`` lists the dimensions this table has foreign keys to. If ``dated_by`` is set, the
    table is partitioned by that time expression, truncated to the calendar period ``grain``.
    ``sorted_by`` sets the sort order within each file and ``bloom_filters`` adds Parquet bloom
    filters, both for data skipping. ``indexes`` lists the columns to index in a relational
    database instead.
    """

    name: str
    columns: tuple[StoredColumn, ...]
    key: tuple[str, ...] = ()
    references: tuple["Table", ...] = ()
    dated_by: Callable[[], Column] | None = None
    grain: str = "week"
    sorted_by: tuple[str, ...] = ()
    bloom_filters: tuple[str, ...] = ()
    indexes: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        """The column names in schema order."""
        return [column.name for column in self.columns]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{column.name}` {column.data_type}" for column in self.columns
        )

    def extended(self, **types: str) -> "Table":
        """Return a copy with extra metadata columns, which readers of the base table don't see."""
        return replace(self, columns=self.columns + make_columns(**types))


def make_columns(**types: str) -> tuple[StoredColumn, ...]:
    """Build columns with no length limit from ``name="type"`` pairs."""
    return tuple(StoredColumn(name, data_type) for name, data_type in types.items())


def get_stored_columns(
    layout: SourceLayout, without: Collection[str] = ()
) -> tuple[StoredColumn, ...]:
    """Return the warehouse columns for a source's fields, excluding the fields in ``without``."""
    return tuple(field.stored for field in layout.fields if field.name not in without)


def get_raw_columns(layout: SourceLayout) -> tuple[StoredColumn, ...]:
    """Return string columns for a source's fields, using their raw names."""
    return tuple(StoredColumn(field.name) for field in layout.fields)


RESTAURANT_ATTRIBUTES = ("restaurant_name", "subzone", "city")
_USER_SK = StoredColumn("user_sk", width=50)

DIM_CUSTOMER = Table(
    "dim_customer",
    (StoredColumn("customer_id", width=50), *get_stored_columns(SURVEY)),
    key=("customer_id",),
)

DIM_RESTAURANT = Table(
    "dim_restaurant",
    tuple(ORDERS[name].stored for name in ("restaurant_id", *RESTAURANT_ATTRIBUTES)),
    key=("restaurant_id",),
)

DIM_CUSTOMER_ORDERS = Table(
    "dim_customer_orders", (ORDERS["customer_id"].stored,), key=("customer_id",)
)

DIM_TIME = Table(
    "dim_time",
    make_columns(
        time_key="bigint",
        order_placed_at="timestamp_ntz",
        date="date",
        time="string",
        day="int",
        month="int",
        year="int",
    )
    + (StoredColumn("weekday", width=20),),
    key=("time_key",),
)

DIM_USER = Table("dim_user", (_USER_SK, EVENTS["user_id"].stored), key=("user_sk",))

DIM_REVIEWER = Table("dim_reviewer", (REVIEWS["user_id"].stored,), key=("reviewer_id",))

FACT_ORDERS = Table(
    "fact_orders",
    get_stored_columns(ORDERS, without=RESTAURANT_ATTRIBUTES),
    key=("order_id",),
    references=(DIM_RESTAURANT, DIM_CUSTOMER_ORDERS),
    dated_by=lambda: col("order_placed_at"),
    grain="day",
    sorted_by=("order_status", "restaurant_id", "order_placed_at"),
    bloom_filters=("customer_id",),
    indexes=("order_placed_at", "restaurant_id", "customer_id"),
)

FACT_APP_EVENTS = Table(
    "fact_app_events",
    (_USER_SK, *get_stored_columns(EVENTS, without=["user_id"])),
    references=(DIM_USER,),
    dated_by=lambda: to_event_time(col("timestamp")),
)

FACT_REVIEWS = Table(
    "fact_reviews",
    get_stored_columns(REVIEWS) + make_columns(sentiment_score="double"),
    references=(DIM_REVIEWER,),
)
