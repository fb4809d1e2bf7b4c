"""Size-balanced sharding by sampled range partitioning, using only built-in DataFrame functions.

Keys are sampled in proportion to record size and split into ranges at the sample quantiles. Exact
statistics are then computed per range. Ranges that are too large for one task or would overflow
their shard are resampled and split until none remain. Only range statistics and samples are
collected, and these scale with the number of shards and shuffle partitions, not the row count.
"""

import json
import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from starmart.llm.columns import pack, seeded_uniform, unpack
from starmart.session import get_shuffle_partitions
from starmart.sources.scratch import materialize

_MIN_PARTS = 32
_SAMPLES_PER_PART = 8
_EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Records sort by (key, side, tie-breaker) and always have side 0, so these sentinels let a range
# boundary sort before or after all records with a given key.
_BEFORE, _AFTER = -1, 1


@dataclass(frozen=True)
class _Range:
    """Statistics for the records from ``splitter`` (a JSON sort key) up to the next boundary."""

    splitter: str | None
    rows: int
    size: int
    has_one_key: bool
    has_one_point: bool


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: Column,
    size: Column,
    tie_breaker: Column,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position in the shard) columns, ordered by ``key``.

    Each shard boundary deviates from its quantile of the total ``size`` by at most ``tolerance``
    times the shard size or half the largest record, whichever is greater. Records with the same
    key share a shard unless that would violate this bound. In that case they are split by
    ``tie_breaker``, then by row position.

    Null keys and tie-breakers sort first. Sizes that are null or below 1 count as 1. Shards may be
    empty if there are few records or one is very large. Existing ``shard`` and ``slot`` columns
    are overwritten. Empty input returns no rows. The input is read twice and must not change
    between reads.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    size = greatest(size.cast("long"), lit(1))
    rows = pack(df, point=_sort_key(key, tie_breaker), size=size)
    key_stats = _aggregate_by_sort_key(rows)
    total, max_row_size, max_key_size = key_stats.select(
        F.sum("size"), F.max("largest"), F.max("size")
    ).first()
    if not total:
        return unpack(rows, {"shard": lit(0), "slot": lit(0).cast("long")})
    max_error = max(tolerance * total / n_shards, max_row_size / 2)
    if max_key_size > 2 * max_error:
        # Generated row IDs are only stable once materialized, so add them only when needed.
        unique_tie = struct(
            "point.tie", monotonically_increasing_id().alias("position")
        )
        rows = materialize(
            rows.withColumn("point", _sort_key(col("point.key"), unique_tie))
        )
        key_stats = _aggregate_by_sort_key(rows)

    task_size = 2 * max(total / get_shuffle_partitions(df.sparkSession), max_error)
    ranges = _plan_ranges(key_stats, total / n_shards, max_error, task_size)
    boundaries, shard_ids, first_slots = zip(
        *_plan_tasks(ranges, n_shards, total, task_size), strict=True
    )
    partitioned_df = _with_range(rows, boundaries).repartitionById(
        len(boundaries), "range"
    )
    offset = row_number().over(Window.partitionBy("range").orderBy("point")) - 1
    return unpack(
        partitioned_df,
        {
            "shard": _lookup_by_range(shard_ids, "int"),
            "slot": _lookup_by_range(first_slots, "long") + offset,
        },
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by shard, with each file sorted by slot, and read it back."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _sort_key(key: Column, tie_breaker: Column | None, side: int = 0) -> Column:
    tie_fields = [] if tie_breaker is None else [tie_breaker.alias("tie")]
    return struct(key.alias("key"), lit(side).alias("side"), *tie_fields)


def _aggregate_by_sort_key(df: DataFrame) -> DataFrame:
    return materialize(
        df.groupBy("point").agg(
            count("*").alias("rows"),
            F.sum("size").alias("size"),
            F.max("size").alias("largest"),
        )
    )


def _plan_ranges(
    key_stats: DataFrame, shard_size: float, max_error: float, task_size: float
) -> list[_Range]:
    """Split oversized ranges until each one fits or cannot be split further."""
    ranges = _compute_range_stats(key_stats, [None])
    attempt = 0
    while True:
        split_counts, offset = {}, 0
        for index, key_range in enumerate(ranges):
            boundary = math.ceil((offset + max_error) / shard_size) * shard_size
            offset += key_range.size
            if (
                boundary < offset - max_error or key_range.size > task_size
            ) and not key_range.has_one_point:
                split_counts[index] = max(
                    _MIN_PARTS, 4 * math.ceil(key_range.size / task_size)
                )
        if not split_counts:
            return ranges
        ranges = _compute_range_stats(
            key_stats, list(_split_ranges(key_stats, ranges, split_counts, attempt))
        )
        attempt += 1


def _compute_range_stats(
    key_stats: DataFrame, boundaries: list[str | None]
) -> list[_Range]:
    """Compute exact statistics for the ranges starting at ``boundaries``, omitting empty ones."""
    first, last = F.min("point"), F.max("point")
    range_stats = (
        _with_range(key_stats, boundaries)
        .groupBy("range")
        .agg(
            F.sum("rows"),
            F.sum("size"),
            first["key"].eqNullSafe(last["key"]),
            first == last,
        )
    )
    return [
        _Range(boundaries[index], *stats)
        for index, *stats in sorted(range_stats.collect())
    ]


def _split_ranges(
    key_stats: DataFrame, ranges: list[_Range], split_counts: dict[int, int], seed: int
) -> Iterator[str | None]:
    """Yield all boundaries in order, adding sampled quantiles of the ranges in ``split_counts``."""
    # Each sort key is sampled with probability size / stride and weighted by max(size, stride).
    strides = [
        (
            key_range.size / (split_counts[index] * _SAMPLES_PER_PART)
            if index in split_counts
            else None
        )
        for index, key_range in enumerate(ranges)
    ]
    stride = _lookup_by_range(strides, "double")
    candidates = array(
        to_json("point", _EXACT_TIMES),
        to_json(_sort_key(col("point.key"), None, _BEFORE), _EXACT_TIMES),
        to_json(_sort_key(col("point.key"), None, _AFTER), _EXACT_TIMES),
    )
    entry = struct(
        "point", greatest("size", stride).alias("weight"), candidates.alias("cuts")
    )
    samples_by_range = dict(
        _with_range(key_stats, [key_range.splitter for key_range in ranges])
        .filter(seeded_uniform(seed, "point") * stride < col("size"))
        .groupBy("range")
        .agg(sort_array(collect_list(entry)))
        .collect()
    )
    for index, key_range in enumerate(ranges):
        yield key_range.splitter
        if sample := samples_by_range.get(index):
            cum_weights = list(accumulate(row.weight for row in sample))
            quantiles = (
                cum_weights[-1] * i / split_counts[index]
                for i in range(split_counts[index])
            )
            indices = [
                *(bisect_left(cum_weights, q) for q in quantiles),
                len(sample) - 1,
            ]
            selection = slice(0, 1) if key_range.has_one_key else slice(1, 3)
            yield from dict.fromkeys(
                bound for i in indices for bound in sample[i].cuts[selection]
            )


def _plan_tasks(
    ranges: list[_Range], n_shards: int, total_size: int, task_size: float
) -> Iterator[tuple[str | None, int, int]]:
    """Coalesce a shard's adjacent ranges up to ``task_size``; yield (boundary, shard, first slot)."""
    offset, prev_shard, slot, load = 0, None, 0, 0
    for key_range in ranges:
        shard = (2 * offset + key_range.size) * n_shards // (2 * total_size)
        if shard != prev_shard or load + key_range.size > task_size:
            slot, load = slot if shard == prev_shard else 0, 0
            yield key_range.splitter, shard, slot
        offset = offset + key_range.size
        prev_shard = shard
        slot = slot + key_range.rows
        load = load + key_range.size


def _with_range(df: DataFrame, boundaries: list[str | None]) -> DataFrame:
    """Add each sort key's ``range`` index by binary search. The first range has no lower bound."""
    array_type = ArrayType(df.schema["point"].dataType)
    lower_bounds = from_json(
        lit(f"[{','.join(boundaries[1:])}]"), array_type, _EXACT_TIMES
    )
    steps = lit([2**power for power in reversed(range(len(boundaries).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        can_advance = get(lower_bounds, index + step - 1) <= col("point")
        return when(can_advance, index + step).otherwise(index)

    return df.withColumn("range", aggregate(steps, lit(0), advance))


def _lookup_by_range(values: list, data_type: str) -> Column:
    """Return the element of ``values`` at the row's ``range`` index."""
    return get(from_json(lit(json.dumps(values)), f"array<{data_type}>"), col("range"))
