"""Warehouse constraint checks, implemented as queries that return violations.

Parquet does not enforce constraints, so each load runs these checks before publishing its tables.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit, when

from starmart.functions.text import too_long
from starmart.model.tables import Table
from starmart.operators.frames import any_of, union_all
from starmart.plans.records import OUT_OF_RANGE_COLUMN

NULL_KEY = "null_key"
DUPLICATE_KEY = "repeated_key"
UNRESOLVED_KEY = "unresolved_key"
NULL_VALUE = "null_value"
OVERSIZE = "oversize"


class ConstraintViolationError(Exception):
    """Raised when new rows violate constraints. ``violations`` holds counts by table and rule."""

    def __init__(self, violations: Mapping[str, Mapping[str, int]]):
        super().__init__(f"constraints violated: {violations}")
        self.violations = violations


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return each null or duplicate ``key_value`` with its ``problem`` and ``row_count``."""
    is_null = isnull("key_value")
    return (
        df.groupBy(col(key).alias("key_value"))
        .agg(count("*").alias("row_count"))
        .filter(is_null | (col("row_count") > 1))
        .withColumn("problem", when(is_null, NULL_KEY).otherwise(DUPLICATE_KEY))
        .select("key_value", "problem", "row_count")
    )


def find_foreign_key_violations(
    fact_df: DataFrame, dim_df: DataFrame, key: str
) -> DataFrame:
    """Return each non-null ``key_value`` missing from the dimension, with its ``fact_rows``."""
    return (
        fact_df.filter(col(key).isNotNull())
        .groupBy(col(key).alias("key_value"))
        .agg(count("*").alias("fact_rows"))
        .join(dim_df.select(col(key).alias("key_value")), "key_value", "left_anti")
    )


def find_not_null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of the given columns."""
    return df.filter(any_of(map(isnull, columns)))


def with_range_flag(table: Table, df: DataFrame) -> Table:
    """Return the table definition, extended with ``OUT_OF_RANGE_COLUMN`` if ``df`` has it."""
    return (
        table.extended(**{OUT_OF_RANGE_COLUMN: "string"})
        if OUT_OF_RANGE_COLUMN in df.columns
        else table
    )


def find_oversize_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return rows with a string exceeding its column width or a number flagged as out of range."""
    conditions = [
        too_long(col(c.name), c.width) for c in table.columns if c.width is not None
    ]
    if OUT_OF_RANGE_COLUMN in df.columns:
        conditions.append(col(OUT_OF_RANGE_COLUMN) != "")
    return df.filter(any_of(conditions))


def count_violations(
    tables: Mapping[Table, DataFrame],
    not_null: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, dict[str, int]]:
    """Count violations by table and rule in a single Spark query, omitting valid tables.

    Key constraints count key values; the others count rows. ``not_null`` maps table names to
    additional required columns.
    """
    violation_dfs = []
    for table, df in tables.items():
        checks = [_label_violations(find_oversize_rows(df, table), OVERSIZE)]
        checks += [
            find_primary_key_violations(df, key).select("problem") for key in table.key
        ]
        checks += [
            _label_violations(
                find_foreign_key_violations(df, tables[parent], *parent.key),
                UNRESOLVED_KEY,
            )
            for parent in table.references
        ]
        if not_null and table.name in not_null:
            checks.append(
                _label_violations(
                    find_not_null_violations(df, not_null[table.name]), NULL_VALUE
                )
            )
        violation_dfs.append(
            union_all(checks).withColumn("table_name", lit(table.name))
        )

    counts: dict[str, dict[str, int]] = {}
    for row in (
        union_all(violation_dfs).groupBy("table_name", "problem").count().collect()
    ):
        counts.setdefault(row["table_name"], {})[row["problem"]] = row["count"]
    return counts


def enforce_constraints(
    tables: Mapping[Table, DataFrame],
    not_null: Mapping[str, Sequence[str]] | None = None,
) -> None:
    """Raise ``ConstraintViolationError`` if any table violates a constraint."""
    if violations := count_violations(tables, not_null):
        raise ConstraintViolationError(violations)


def _label_violations(violations: DataFrame, problem: str) -> DataFrame:
    return violations.select(lit(problem).alias("problem"))
