"""Helpers for composing DataFrames."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, least, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.session import get_shuffle_partitions

_NUMBERS_PER_CHUNK = 4096


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local relation that is visible to the optimizer and needs no Python worker."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def row_counts(dfs: Mapping[str, DataFrame], label: str = "name") -> DataFrame:
    """Return one row per DataFrame, with its name in ``label`` and its row count in ``count``."""
    return union_all(
        df.select(lit(name).alias(label), count("*").alias("count"))
        for name, df in dfs.items()
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null join keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end``, inclusive.

    Requires ``end >= start``. Ranges are chunked and repartitioned first, so that a large range is
    not expanded in a single task.
    """
    chunk_starts = sequence(start, end, lit(_NUMBERS_PER_CHUNK))
    chunks = df.withColumn(output_col, explode(chunk_starts)).repartition(
        get_shuffle_partitions(df.sparkSession)
    )
    numbers = sequence(output_col, least(end, col(output_col) + _NUMBERS_PER_CHUNK - 1))
    return chunks.withColumn(output_col, explode(numbers))


def prevent_filter_pushdown(df: DataFrame, column: str) -> DataFrame:
    """Stop downstream filters from recomputing an expensive column, leaving the rows unchanged.

    Catalyst pushes a filter below a projection by inlining the column's expression. It can't push
    the filter below a generator, and a single-element ``explode`` adds negligible overhead.
    """
    return df.withColumn(column, explode(array(column)))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where an expensive column is null, evaluating the column only once."""
    return prevent_filter_pushdown(df, column).where(col(column).isNotNull())
