"""Forecast daily revenue per city as the product of level, trend and weekday seasonality.

All three components are estimated from per-city weighted sums over the full training period. For
cities with few orders, trend and seasonality are shrunk toward estimates pooled across all cities.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    explode,
    get,
    greatest,
    lit,
    pmod,
    sequence,
)

from starmart.functions.measures import MONEY_SUM_TYPE, ratio
from starmart.plans import marts
from starmart.sources.scratch import materialize

WEEK = 7
# Order count at which a city's estimates and the pooled estimates have equal weight.
_SHRINKAGE_ORDERS = 3000
# Days of history at which the trend is shrunk by half.
_SHRINKAGE_DAYS = 4 * WEEK
# Fraction of typical weekly orders, across all cities, at which a week gets about half weight.
_FULL_WEIGHT_WEEK_SHARE = 0.1


def forecast_city_revenue(
    orders: DataFrame, restaurants: DataFrame, train_end: date, horizon: int = 14
) -> DataFrame:
    """Return each city's ``forecast`` and actual ``revenue`` for the days after ``train_end``."""
    daily = materialize(
        orders.groupBy("restaurant_id", marts.order_date())
        .agg(*marts.sales())
        .join(restaurants.filter(col("city").isNotNull()), "restaurant_id")
        .groupBy("city", "order_date")
        .agg(*marts.sales_aggregates())
    )
    # Day offsets are relative to train_end, so training rows have day <= 0.
    history = daily.withColumn("day", datediff("order_date", lit(train_end))).filter(
        "day <= 0"
    )
    forecasts = _fit_city_models(history).withColumn(
        "day", explode(sequence(lit(1), lit(horizon)))
    )
    trend = 1 + col("slope") * (col("day") - col("middle"))
    forecast = col("level") * trend * get("factors", pmod("day", WEEK))
    return (
        forecasts.withColumn("order_date", date_add(lit(train_end), "day"))
        .join(daily, ["city", "order_date"], "left")
        .select(
            "city",
            "order_date",
            coalesce("revenue", lit(0)).cast(MONEY_SUM_TYPE).alias("revenue"),
            greatest(forecast, lit(0.0)).alias("forecast"),
        )
    )


def _build_weighted_calendar(history: DataFrame) -> DataFrame:
    """Assign a ``weight`` and a ``time`` index to each ``day`` in the weeks that have orders.

    Weeks are weighted by order volume so that a few misdated orders from years ago don't dilute
    the level. The time index advances by the same weights, limiting their leverage on the trend.
    """
    weeks = history.groupBy(ceil(col("day") / WEEK).alias("week")).agg(
        F.sum("orders").cast("double").alias("orders"), F.min("day").alias("day")
    )
    orders = col("orders")
    last_day = col("week") * WEEK
    typical_orders, first_day = weeks.select(
        F.sum(orders**2) / F.sum(orders), F.min("day")
    ).first()
    days = sequence(greatest(last_day - WEEK + 1, lit(first_day)), last_day)
    weight = (
        (1 + _FULL_WEIGHT_WEEK_SHARE)
        * orders
        / (orders + _FULL_WEIGHT_WEEK_SHARE * (typical_orders or 0))
    )
    weighted_age = F.sum("weight").over(Window.orderBy(desc("day"))) - col("weight")
    calendar = weeks.select(explode(days).alias("day"), weight.alias("weight"))
    return calendar.withColumn("time", -weighted_age)


def _fit_city_models(history: DataFrame) -> DataFrame:
    """Fit each city's mean ``level``, relative ``slope`` and weekday ``factors``.

    The trend is centred on ``middle``, the weighted mean time. Days without orders have no row for
    a city but count as zero revenue, because the denominators come from the full calendar.
    """
    calendar = materialize(_build_weighted_calendar(history))
    weight = col("weight")
    weekday_flags = [
        (pmod("day", WEEK) == weekday).cast("int") for weekday in range(WEEK)
    ]
    sums = (
        F.sum(weight * term)
        for term in (1, col("time"), col("time") ** 2, *weekday_flags)
    )
    weight_sum, time_sum, time_sq_sum, *weekday_weights = (
        value or 0.0 for value in calendar.select(*sums).first()
    )
    mean_time = time_sum / weight_sum if weight_sum else 0.0
    slope_denom = (
        time_sq_sum - time_sum * mean_time + weight_sum * _SHRINKAGE_DAYS**2 / 12
    )
    revenue = weight * col("revenue").cast("double")
    level = ratio(F.sum(revenue), lit(weight_sum))

    def estimate_weekday_factor(is_weekday: Column, weekday_weight: float) -> Column:
        return coalesce(
            ratio(F.sum(revenue * is_weekday), level * weekday_weight), lit(1.0)
        )

    slope = coalesce(
        ratio(F.sum(revenue * (col("time") - mean_time)), level * slope_denom), lit(0.0)
    )
    params = [slope, *map(estimate_weekday_factor, weekday_flags, weekday_weights)]
    city_weight = F.sum("orders") / (F.sum("orders") + _SHRINKAGE_ORDERS)
    weighted_history = history.join(calendar, "day")
    pooled_params = weighted_history.select(params).first()
    slope, *factors = (
        city_weight * param + (1 - city_weight) * pooled
        for param, pooled in zip(params, pooled_params)
    )
    return weighted_history.groupBy("city").agg(
        level.alias("level"),
        lit(mean_time).alias("middle"),
        slope.alias("slope"),
        array(*factors).alias("factors"),
    )
