"""Window functions over a whole table, or over groups of any size, without a single-task sort.

Each function range-partitions the rows into slices of similar size, processes them in parallel,
and carries one aggregate per slice forward to later slices. Keyed functions do this for hot keys
only and use a regular window for the rest. Sliced rows are materialized, so pass only the columns
needed. The input is read more than once, so it must be deterministic, and should be materialized
if it is expensive to compute.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    get,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from starmart.operators.frames import null_safe_join
from starmart.operators.skew import find_hot_keys
from starmart.session import get_shuffle_partitions
from starmart.sources.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in its lowest 33 bits.
ROW_ID_BITS = 33

Order = Sequence[Column | str]

_SLICE = "_slice"
_INDEX_IN_SLICE = "_place_in_slice"
_WITHIN_SLICE_AGG = "_within_slice"
_PRECEDING_SLICES_AGG = "_from_earlier_slices"


def row_index_in_partition() -> Column:
    """Return the 0-based row index within the partition. It is stable only once materialized."""
    return monotonically_increasing_id().bitwiseAND(2**ROW_ID_BITS - 1)


def with_row_number(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` must have no ties."""
    sliced_df = _materialize_range_slices(df, order_by)
    row_number = (
        _sum_preceding_slices(sliced_df, count("*")) + F.col(_INDEX_IN_SLICE) + 1
    )
    return sliced_df.withColumn(output_col, row_number).drop(_SLICE, _INDEX_IN_SLICE)


def with_global_running_total(
    df: DataFrame, order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add an inclusive running total of ``value`` over all rows. ``value`` must not be null."""
    sliced_df = _materialize_range_slices(df, order_by)
    slice_running_total = F.sum(value).over(
        Window.partitionBy(_SLICE).orderBy(_INDEX_IN_SLICE)
    )
    total = _sum_preceding_slices(sliced_df, F.sum(value)) + slice_running_total
    return (
        _repartition_by_slice(sliced_df)
        .withColumn(output_col, total)
        .drop(_SLICE, _INDEX_IN_SLICE)
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add an inclusive running total of ``value`` per key. ``value`` must not be null."""
    aggregated_df = _aggregate_preceding_rows(
        df, keys, order_by, value, F.sum, F.sum(value)
    )
    total = (
        coalesce(_PRECEDING_SLICES_AGG, lit(0))
        + coalesce(_WITHIN_SLICE_AGG, lit(0))
        + value
    )
    return aggregated_df.withColumn(output_col, total).drop(
        _WITHIN_SLICE_AGG, _PRECEDING_SLICES_AGG
    )


def with_preceding_value(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add the last non-null ``value`` from the preceding rows with the same key.

    This is equivalent to ``lag`` if ``value`` is never null, and acts as an as-of lookup if
    ``value`` is sparse.
    """
    last_in_slice = max_by(value, when(value.isNotNull(), F.col(_INDEX_IN_SLICE)))
    aggregated_df = _aggregate_preceding_rows(
        df, keys, order_by, value, lambda col: last(col, True), last_in_slice
    )
    return aggregated_df.withColumn(
        output_col, coalesce(_WITHIN_SLICE_AGG, _PRECEDING_SLICES_AGG)
    ).drop(_WITHIN_SLICE_AGG, _PRECEDING_SLICES_AGG)


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: Column,
    agg_func: Callable[[Column], Column],
    slice_agg: Column,
) -> DataFrame:
    """Aggregate preceding rows per key in two parts: the current slice and all earlier slices."""
    hot_keys = find_hot_keys(df, keys)
    non_skewed_df = (
        df if hot_keys is None else null_safe_join(df, hot_keys, keys, "left_anti")
    )
    non_skewed_result = non_skewed_df.withColumns(
        {
            _WITHIN_SLICE_AGG: agg_func(value).over(
                _preceding_rows_window(keys, order_by)
            ),
            _PRECEDING_SLICES_AGG: lit(None),
        }
    )
    if hot_keys is None:
        return non_skewed_result

    slice_keys = [*keys, _SLICE]
    sliced_df = _materialize_range_slices(
        null_safe_join(df, hot_keys, keys, "left_semi"), [*keys, *order_by]
    )
    prefix_agg = (
        agg_func(F.col("summary"))
        .over(_preceding_rows_window(keys, [_SLICE]))
        .alias(_PRECEDING_SLICES_AGG)
    )
    # At most one row per hot key plus one per slice, which bounds the broadcast size.
    prefix_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(slice_agg.alias("summary"))
        .select(*slice_keys, prefix_agg)
    )
    repartitioned_df = _repartition_by_slice(sliced_df)
    windowed_df = repartitioned_df.withColumn(
        _WITHIN_SLICE_AGG,
        agg_func(value).over(_preceding_rows_window(slice_keys, [_INDEX_IN_SLICE])),
    )
    skewed_result = null_safe_join(windowed_df, broadcast(prefix_df), slice_keys).drop(
        _SLICE, _INDEX_IN_SLICE
    )
    return non_skewed_result.unionByName(skewed_result)


def _preceding_rows_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _sum_preceding_slices(sliced_df: DataFrame, slice_agg: Column) -> Column:
    """Return the sum of ``slice_agg`` over all slices before the current row's slice."""
    # Collects one value per slice, so the result is bounded by the shuffle partition count.
    totals = dict(sliced_df.groupBy(_SLICE).agg(slice_agg).collect())
    preceding_totals = (totals.get(index, 0) for index in range(max(totals, default=0)))
    return get(lit(list(accumulate(preceding_totals, initial=0))), F.col(_SLICE))


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    # Hash partitioning or adaptive partition coalescing would put several slices in one task.
    return sliced_df.repartitionById(
        get_shuffle_partitions(sliced_df.sparkSession), _SLICE
    )


def _materialize_range_slices(df: DataFrame, order_by: Order) -> DataFrame:
    """Add each row's slice ID and index, then materialize because range boundaries are sampled."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {_SLICE: spark_partition_id(), _INDEX_IN_SLICE: row_index_in_partition()}
        )
    )
