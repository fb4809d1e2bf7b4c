"""Export of the eight marts as persistent tables that dashboards can read after the job ends.

The target is a relational database or a folder, where each mart is written as Parquet to
``current/MART``. In both cases an export replaces the previous one as a unit.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starmart.functions.measures import MONEY_SUM_TYPE
from starmart.loads.delivery import deliver_tables
from starmart.loads.warehouse import Warehouse
from starmart.model.tables import (
    DIM_RESTAURANT,
    FACT_APP_EVENTS,
    FACT_ORDERS,
    FACT_REVIEWS,
    Table,
    make_columns,
)
from starmart.operators.frames import create_local_df, union_all
from starmart.plans import marts
from starmart.session import run_in_parallel
from starmart.sources.database import Database
from starmart.sources.filesystem import Folder
from starmart.sources.outbox import replacing

CURRENT = "current"

_CONTROL_TOTALS_SCHEMA = {
    "mart": "string",
    "row_count": "long",
    "count_sum": "long",
    "amount_sum": MONEY_SUM_TYPE,
}
_COUNT_COLUMNS = ("orders", "events", "reviews")
_AMOUNT_COLUMNS = ("total", "revenue")


def export_marts(warehouse: Warehouse, target: Database | str) -> DataFrame:
    """Export all marts from one warehouse snapshot and return control totals from the target.

    Each ``mart`` has a ``row_count``, plus the ``count_sum`` and ``amount_sum`` of its count and
    amount columns. A sum is null if the mart has no such column or the column has no values.
    """
    mart_dfs = get_current_marts(warehouse)
    if isinstance(target, Database):
        totals = _export_to_database(mart_dfs, target)
    else:
        totals = _export_to_folder(mart_dfs, Folder(warehouse.spark, target))
    return create_local_df(
        warehouse.spark,
        totals,
        ", ".join(map(" ".join, _CONTROL_TOTALS_SCHEMA.items())),
    )


def get_current_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the mart DataFrames by view name. They read a snapshot unaffected by later loads."""
    orders, restaurants = warehouse.read_together(FACT_ORDERS, DIM_RESTAURANT)
    return {
        "v_orders_base": marts.orders_base(orders, restaurants),
        "v_revenue_daily": marts.revenue_daily(orders),
        "v_revenue_by_area": marts.revenue_by_area(orders, restaurants),
        "v_order_status_ratio": marts.order_status_ratio(orders),
        "v_distance_items_dist": marts.distance_items_dist(orders),
        "v_event_funnel": marts.event_funnel(warehouse.read(FACT_APP_EVENTS)),
        "v_reviews_summary": marts.reviews_summary(warehouse.read(FACT_REVIEWS)),
        "v_top_restaurants": marts.top_restaurants(orders, restaurants),
    }


def _export_to_folder(mart_dfs: dict[str, DataFrame], outbox: Folder) -> list[tuple]:
    with replacing(outbox, CURRENT) as path:
        write_tasks = [
            partial(df.write.parquet, f"{path}/{name}") for name, df in mart_dfs.items()
        ]
        run_in_parallel(outbox.spark, write_tasks)

    def compute_mart_totals(name: str) -> DataFrame:
        exported_df = outbox.spark.read.parquet((outbox / CURRENT / name).path)
        sums = (
            F.sum(column) if column else lit(None)
            for column in _get_measure_columns(exported_df.columns)
        )
        return exported_df.select(lit(name), F.count("*"), *sums).toDF(
            *_CONTROL_TOTALS_SCHEMA
        )

    return union_all(map(compute_mart_totals, mart_dfs)).collect()


def _export_to_database(
    mart_dfs: dict[str, DataFrame], database: Database
) -> list[tuple]:
    tables = {
        Table(name, make_columns(**dict(df.dtypes))): df
        for name, df in mart_dfs.items()
    }
    deliver_tables(tables, database)
    control_totals = []
    for table, df in tables.items():
        totals = database.totals(df.sparkSession, table)
        count, amount = map(totals.sums.get, _get_measure_columns(table.column_names))
        control_totals.append(
            (table.name, totals.rows, None if count is None else int(count), amount)
        )
    return control_totals


def _get_measure_columns(columns: Collection[str]) -> list[str | None]:
    """Return a mart's count and amount column names, with None for either if absent."""
    candidate_groups = (_COUNT_COLUMNS, _AMOUNT_COLUMNS)
    return [
        next((name for name in candidates if name in columns), None)
        for candidates in candidate_groups
    ]
