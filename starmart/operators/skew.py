"""Hot key detection and skew-aware joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, octet_length

from starmart.operators.frames import null_safe_join, create_local_df
from starmart.session import get_broadcast_threshold, get_hot_key_threshold
from starmart.sources.scratch import materialize

MAX_HOT_KEYS = 2000
MAX_HOT_BYTES = 64 * 1024 * 1024

_SAMPLED_ROWS_PER_HOT_KEY = 40
_BYTES_PER_VALUE = 16


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task, hinted for broadcast, or None if none exist.

    The keys are estimated from a sample, which affects the execution strategy but not the result.
    At most ``MAX_HOT_KEYS`` are returned, so no other key exceeds ``1 / MAX_HOT_KEYS`` of the rows.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    sampled_threshold = min(threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    hot_keys = (
        df.select(*keys)
        .sample(sampled_threshold / threshold, seed=0)
        .groupBy(*keys)
        .count()
        .filter(col("count") >= sampled_threshold)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .select(*keys)
    )
    rows = hot_keys.collect()
    return (
        broadcast(create_local_df(df.sparkSession, rows, hot_keys.schema))
        if rows
        else None
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Scan the DataFrame to estimate its uncompressed size in bytes."""
    row_bytes = sum(
        coalesce(octet_length(col(name).cast("string")), lit(0)) + _BYTES_PER_VALUE
        for name in df.columns
    )
    return df.select(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's measured size is within the broadcast threshold."""
    return measure_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension (many-to-one), handling skewed join keys.

    A dimension within the broadcast threshold is broadcast. Otherwise only its hot-key rows are,
    and the remaining facts use a shuffle join. The join is null-safe. Measuring the dimension
    costs an extra scan, so pass one that is stored or materialized.
    """
    if fits_broadcast(dimension):
        return null_safe_join(facts, broadcast(dimension), keys, how)
    return skew_aware_lookup(facts, dimension, keys, how)


def skew_aware_lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``lookup`` without a full broadcast, for dimensions that grow with the facts.

    If even the hot-key rows are too large to broadcast, skew handling is left to adaptive execution.
    """
    hot_keys = find_hot_keys(facts, keys)
    hot_dimension = (
        None
        if hot_keys is None
        else null_safe_join(dimension, hot_keys, keys, "left_semi")
    )
    if hot_dimension is None or measure_size_bytes(hot_dimension) > MAX_HOT_BYTES:
        return null_safe_join(facts, dimension, keys, how)
    hot_facts = null_safe_join(facts, hot_keys, keys, "left_semi")
    hot_joined = null_safe_join(hot_facts, broadcast(hot_dimension), keys, how)
    cold_joined = null_safe_join(
        null_safe_join(facts, hot_keys, keys, "left_anti"), dimension, keys, how
    )
    return cold_joined.unionByName(hot_joined)


def skew_aware_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose key occurs in ``right``. Both sides may be skewed."""
    return lookup(left, materialize(right.select(*keys).distinct()), keys, "left_semi")
