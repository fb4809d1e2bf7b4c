"""Helpers for passing input columns through an operator without name collisions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, struct, xxhash64

_RECORD = "record"
_RANDOM_BITS = 53


def pack(
    df: DataFrame, *passthrough_cols: Column | str, **working_cols: Column
) -> DataFrame:
    """Nest the input columns in one struct and select ``working_cols`` alongside it.

    ``passthrough_cols`` selects the input columns to preserve, and defaults to all of them.
    """
    aliased_cols = (column.alias(name) for name, column in working_cols.items())
    return df.select(struct(*(passthrough_cols or ["*"])).alias(_RECORD), *aliased_cols)


def unpack(packed: DataFrame, new_cols: Mapping[str, Column]) -> DataFrame:
    """Restore the packed columns and append ``new_cols``, which replace any of the same name."""
    names = packed.schema[_RECORD].dataType.names
    restored = [
        col(_RECORD)[name].alias(name) for name in names if name.lower() not in new_cols
    ]
    return packed.select(
        *restored, *(column.alias(name) for name, column in new_cols.items())
    )


def seeded_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1), deterministic across task retries."""
    return (
        shiftrightunsigned(xxhash64(lit(seed), *columns), 64 - _RANDOM_BITS)
        / 2**_RANDOM_BITS
    )
