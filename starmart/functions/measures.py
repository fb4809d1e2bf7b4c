"""Aggregates and ratios shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, greatest, least, lit, try_divide

MONEY_SUM_TYPE = "decimal(20,2)"


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum, or null if there are no values. Re-aggregating preserves the type."""
    return F.sum(amount).cast(MONEY_SUM_TYPE)


def money_mean(amount: Column | str) -> Column:
    """Return the unrounded mean. ``avg`` on a decimal would round to six decimal places."""
    return ratio(F.sum(amount), F.count(amount))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is null or 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to ``[lower, upper]``. Null becomes ``lower``."""
    return least(greatest(value, lit(lower)), lit(upper))


def rounded_percent(count: Column, total: Column) -> Column:
    """Return ``100 * count / total``, rounded half up to two decimals with exact arithmetic."""
    basis_points = call_function(
        "div", count.cast("decimal(20,0)") * 20000 + total, total * 2
    )
    return (basis_points.cast("decimal(5,0)") / 100).cast("decimal(5,2)")
