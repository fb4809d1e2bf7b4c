"""Prune frequency tables so that they are small enough to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, floor, log2

_STEPS_PER_DOUBLING = 8


def most_frequent(
    counts: DataFrame, limit: int, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count`` per group. Assumes few groups.

    Only a log-scale histogram of the counts is sorted, which has fewer than 512 rows per group.
    Rows in the same bin are kept or dropped together, so no tiebreaker is needed.
    """
    binned = counts.withColumn("magnitude", floor(_STEPS_PER_DOUBLING * log2("count")))
    window = Window.partitionBy(*group_columns).orderBy(desc("magnitude"))
    top_bins = (
        binned.groupBy(*group_columns, "magnitude")
        .agg(F.sum(count("*")).over(window).alias("rows"))
        .filter(col("rows") <= limit)
    )
    return binned.join(
        broadcast(top_bins), [*group_columns, "magnitude"], "left_semi"
    ).drop("magnitude")
