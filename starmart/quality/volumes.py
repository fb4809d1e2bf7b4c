"""Detection of missing exports and volume anomalies, which record-level checks cannot catch."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lag,
    lit,
    sequence,
    sort_array,
    when,
)

from starmart.operators.frames import union_all
from starmart.sources.scratch import materialize

_BASELINE_LAG_DAYS = (7, 14, 21, 28)


def compute_volume_alerts(
    sources: Mapping[str, DataFrame], tolerance: float = 0.5
) -> DataFrame:
    """Count each source's daily ``records`` from the first to the last export of any source.

    ``expected`` is the median for the same weekday over the previous four weeks. ``status`` is
    ``absent``, ``no_baseline``, ``low`` or ``high`` (beyond ``tolerance`` of expected), or ``ok``.
    Only the date column is read, and steps after the count handle one row per source and day.
    """
    key_cols = ["source_table", "export_date"]
    arrivals = union_all(
        df.select(lit(name), "export_date").toDF(*key_cols)
        for name, df in sources.items()
    )
    daily_counts = materialize(
        arrivals.groupBy(*key_cols).agg(count("*").alias("records"))
    )
    date_spine = (
        daily_counts.select(
            sequence(F.min("export_date"), F.max("export_date")).alias("days")
        )
        .select(explode("days").alias("export_date"))
        .withColumn("source_table", explode(lit([*sources])))
    )

    window = Window.partitionBy("source_table").orderBy("export_date")
    records = col("records")
    expected = col("expected")
    prior_counts = col("earlier")
    # Lags that fall before the start of the date spine are null and sort first.
    sorted_prior_counts = sort_array(
        array(*(lag(records, lag_days).over(window) for lag_days in _BASELINE_LAG_DAYS))
    )
    status = (
        when(records == 0, "absent")
        .when(expected.isNull(), "no_baseline")
        .when(records < (1 - tolerance) * expected, "low")
        .when(records > (1 + tolerance) * expected, "high")
        .otherwise("ok")
    )
    return (
        date_spine.join(daily_counts, key_cols, "left")
        .fillna(0, ["records"])
        .withColumn("earlier", sorted_prior_counts)
        .withColumn(
            "expected",
            when(prior_counts[0].isNotNull(), (prior_counts[1] + prior_counts[2]) / 2),
        )
        .select(*key_cols, records, expected, status.alias("status"))
    )
