"""Reports on silently dropped or coerced data and on late-arriving records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, isnull, to_date, when

from starmart.functions.answers import AGREEMENT_SCORES, yes_flag
from starmart.functions.measures import money_sum, ratio
from starmart.functions.orders import distance_km
from starmart.functions.text import fold_text, is_present, full_field_pattern
from starmart.model.fields import AGREEMENT, FLAG
from starmart.model.layouts import ORDERS, SURVEY
from starmart.plans.records import parse_records

# Answers that explicitly mean "no".
_NEGATIVE_ANSWERS = ("no", "false", "0")

_NUMBER_PATTERN = r"([0-9]++\.?[0-9]*+|\.[0-9]++)\s*+"
_KILOMETRES_PATTERN = _NUMBER_PATTERN + "(kms?|kilomet(er|re)s?)?"


def reconcile_revenue(raw_orders: DataFrame) -> DataFrame:
    """Compute control totals per export date for records and revenue in and out of the marts.

    ``outcome`` is ``counted``, ``unpriced`` for an order without a parseable total, or
    ``no_<field>`` for a dropped record, where ``<field>`` is its first missing required field.
    """
    required = [field.name for field in ORDERS.fields if field.required]
    outcome = coalesce(
        *(when(isnull(name), f"no_{name}") for name in required),
        when(isnull("total"), "unpriced").otherwise("counted"),
    )
    return (
        parse_records(raw_orders, ORDERS)
        .groupBy("export_date", outcome.alias("outcome"))
        .agg(count("*").alias("records"), money_sum("total").alias("amount"))
    )


def find_malformed_distances(orders: DataFrame) -> DataFrame:
    """Return distances that are not plain km values, which the digits-only parser may misread.

    ``problem`` is ``unreadable``, ``joined_digits`` (e.g. ``1-2km``), ``metres`` (``750 m``),
    ``other_unit`` (``2 miles``), ``bound`` (``<1km``) or ``other_text`` (``approx. 3km``).
    """
    distance = col("distance")

    def matches(pattern: str) -> Column:
        return fold_text(distance).rlike(full_field_pattern(pattern))

    problem = (
        when(isnull("read_as_km"), "unreadable")
        .when(matches(_KILOMETRES_PATTERN), None)
        .when(distance.rlike("[0-9][^0-9.]++[0-9]"), "joined_digits")
        .when(matches(_NUMBER_PATTERN + "(m|met(er|re)s?)"), "metres")
        .when(matches(_NUMBER_PATTERN + "[a-z]+"), "other_unit")
        .when(matches(r"[<>]=?\s*" + _KILOMETRES_PATTERN), "bound")
        .otherwise("other_text")
    )
    return (
        orders.filter(distance.isNotNull())
        .groupBy(distance)
        .agg(count("*").alias("orders"))
        .withColumn("read_as_km", distance_km(distance))
        .select(distance, problem.alias("problem"), "read_as_km", "orders")
        .filter(col("problem").isNotNull())
    )


def find_defaulted_answers(raw_survey: DataFrame) -> DataFrame:
    """Return non-missing answers that default to neutral or false because no rule matches them."""
    agreement_cols = [field.name for field in SURVEY.fields if field.kind == AGREEMENT]
    flag_cols = [field.name for field in SURVEY.fields if field.kind == FLAG]
    answer = col("answer")
    is_flag = col("field_name").isin(flag_cols)
    is_known = when(
        is_flag, yes_flag(answer) | fold_text(answer).isin(*_NEGATIVE_ANSWERS)
    ).otherwise(answer.isin(*AGREEMENT_SCORES))
    stored_as = when(is_flag, "false").otherwise("neutral").alias("stored_as")
    return (
        raw_survey.unpivot([], agreement_cols + flag_cols, "field_name", "answer")
        .filter(is_present(answer) & ~is_known)
        .groupBy("field_name", answer, stored_as)
        .agg(count("*").alias("records"))
    )


def compute_arrival_delays(df: DataFrame, event_time: Column) -> DataFrame:
    """Count records by days from event time to export, with the cumulative share arrived.

    This shows how long daily metrics keep changing, and so what a late-data cutoff would drop.
    """
    delays = df.groupBy(
        datediff("export_date", to_date(event_time)).alias("days_late")
    ).agg(count("*").alias("records"))
    # The window has only one row per day of delay and excludes unparseable times from the shares.
    window = Window.partitionBy(isnull("days_late"))
    cumulative_share = ratio(
        F.sum("records").over(window.orderBy("days_late")),
        F.sum("records").over(window),
    )
    return delays.withColumn("share_arrived", cumulative_share).filter(
        col("days_late").isNotNull()
    )
