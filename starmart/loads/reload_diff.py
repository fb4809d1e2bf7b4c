"""Preview of the rows that a reload would add, remove and change in each table."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, first, isnull, lit, struct, when

from starmart.loads.stars import LoadOptions, load_subject
from starmart.loads.warehouse import SUBJECTS, Subject, Warehouse
from starmart.model import tables
from starmart.model.tables import Table
from starmart.operators.frames import union_all, explode_range
from starmart.operators.ordering import with_running_total
from starmart.operators.sentiment import Scorer
from starmart.operators.skew import lookup
from starmart.session import run_in_parallel
from starmart.sources.filesystem import Folder
from starmart.sources.outbox import replacing
from starmart.sources.scratch import materialize, new_scratch_path
from starmart.sources.store import Release

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"

# Dimensions with keys generated at load time. A reassigned key does not count as a difference.
_SURROGATE_KEY_DIMENSIONS = (tables.DIM_CUSTOMER, tables.DIM_TIME, tables.DIM_USER)
# Tables whose rows keep a stable key while their other values can change.
_MUTABLE_TABLES = (tables.DIM_RESTAURANT, tables.FACT_ORDERS)


def review_reload(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame | str],
    report_dir: str,
    scorer: Scorer,
) -> DataFrame:
    """Diff the published tables against a staged reload of ``sources`` and return per-table counts.

    The warehouse is not modified. Differing rows are written to ``report_dir/TABLE`` as Parquet
    in the ``diff_rows`` format, overwriting any previous report.
    """
    spark = warehouse.spark
    staging_warehouse = Warehouse(spark, new_scratch_path(spark, "staged"))
    reports = Folder(spark, report_dir)

    def diff_subject(subject: Subject) -> DataFrame:
        published = warehouse.store(subject).current()
        load_subject(
            staging_warehouse,
            subject,
            sources[subject.name],
            LoadOptions(scorer=scorer, check=False),
        )
        diff_table = partial(
            _summarize_table_diff,
            published,
            staging_warehouse.store(subject).current(),
            reports,
        )
        return union_all(
            run_in_parallel(
                spark, [partial(diff_table, table) for table in subject.tables]
            )
        )

    diff_tasks = [
        partial(diff_subject, subject)
        for subject in SUBJECTS
        if subject.name in sources
    ]
    return union_all(run_in_parallel(spark, diff_tasks))


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, key: str | None = None
) -> DataFrame:
    """Return one row per difference, with the ``change`` type and ``old`` and ``new`` row structs.

    Identical rows are matched one-to-one and excluded. Remaining old and new rows with the same
    ``key`` are paired and reported as changed.
    """
    signed_df = old_df.withColumn("sign", lit(-1)).unionByName(
        new_df.withColumn("sign", lit(1))
    )
    unmatched_df = materialize(
        signed_df.groupBy(*old_df.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter(col("sign") != 0)
        .select(
            struct(*old_df.columns).alias("row"),
            (col("sign") > 0).alias("is_new"),
            F.abs("sign").alias("copies"),
        )
    )
    row, is_new = col("row"), col("is_new")
    side_cols = {"old": when(~is_new, row), "new": when(is_new, row)}
    if key is None:
        pairs = explode_range(
            unmatched_df, lit(1), col("copies"), "number"
        ).withColumns(side_cols)
    else:
        keyed_df = unmatched_df.withColumn("key", row[key])
        running_counts = with_running_total(
            keyed_df, ["key", "is_new"], ["row"], col("copies"), "last"
        )
        pairs = (
            explode_range(
                running_counts, col("last") - col("copies") + 1, col("last"), "number"
            )
            .groupBy("key", "number")
            .agg(
                *(
                    first(column, ignorenulls=True).alias(name)
                    for name, column in side_cols.items()
                )
            )
        )
    change_type = (
        when(isnull("old"), ADDED).when(isnull("new"), REMOVED).otherwise(CHANGED)
    )
    return pairs.select(change_type.alias("change"), "old", "new")


def _summarize_table_diff(
    published: Release, staged: Release, reports: Folder, table: Table
) -> DataFrame:
    key = table.key[0] if table in _MUTABLE_TABLES else None
    diff_df = diff_rows(
        _read_without_surrogate_keys(published, table),
        _read_without_surrogate_keys(staged, table),
        key,
    )
    with replacing(reports, table.name) as path:
        diff_df.write.parquet(path)

    def count_rows(release: Release) -> Column:
        return lit(release.read(table).count()).cast("long")

    report_df = reports.spark.read.schema(diff_df.schema).parquet(
        (reports / table.name).path
    )
    return report_df.select(
        lit(table.name).alias("table_name"),
        (rows_published := count_rows(published)).alias("rows_published"),
        count_rows(staged).alias("rows_staged"),
        (rows_published - count_if(col("change") != ADDED)).alias("unchanged"),
        *(
            count_if(col("change") == change_type).alias(change_type)
            for change_type in (CHANGED, REMOVED, ADDED)
        ),
    )


def _read_without_surrogate_keys(release: Release, table: Table) -> DataFrame:
    """Read a table without its surrogate keys, resolving ``user_sk`` to user columns for events."""
    df = release.read(table)
    if table == tables.FACT_APP_EVENTS:
        return lookup(df, release.read(tables.DIM_USER), ["user_sk"], "left").drop(
            "user_sk"
        )
    return df.drop(*table.key) if table in _SURROGATE_KEY_DIMENSIONS else df
