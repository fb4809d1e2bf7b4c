"""Derived columns for orders."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_count,
    regexp_replace,
    split,
)

from starmart.functions.text import extract_first_group, fold_text

DISTANCE_NOISE_PATTERN = "[^0-9.]+"
DISTANCE_TYPE = "decimal(18,6)"
QUANTITY_SEPARATOR = " x "

DISCOUNTS = (
    "restaurant_discount_promo",
    "restaurant_discount_flat",
    "gold_discount",
    "brand_pack_discount",
)
FAILED_STATUSES = ("rejected", "cancelled", "returned", "timed out")


def distance_km(distance: Column | str) -> Column:
    """Parse a distance from its digits and dots. Units are ignored, so ``750m`` becomes 750."""
    digits = regexp_replace(distance, DISTANCE_NOISE_PATTERN, "")
    return nullif(digits, lit("")).try_cast(DISTANCE_TYPE)


def items_count(items: Column | str) -> Column:
    """Count line items by their quantity separators, ignoring quantities. Return 0 for null."""
    return coalesce(regexp_count(items, lit(QUANTITY_SEPARATOR)), lit(0))


def item_lines(items: Column | str) -> Column:
    """Split an item list before each quantity, since dish names may contain commas."""
    return split(items, f", (?=[0-9]++{QUANTITY_SEPARATOR})")


def line_quantity(line: Column) -> Column:
    """Return the quantity from a line item such as ``2 x Rice``, or null if malformed."""
    return extract_first_group(line, f"^([0-9]{{1,6}}){QUANTITY_SEPARATOR}").cast("int")


def line_dish(line: Column) -> Column:
    """Return the dish name from a line item such as ``2 x Rice``, or null if malformed."""
    return extract_first_group(
        line, rf"(?sU)^[0-9]{{1,6}}{QUANTITY_SEPARATOR}\s*+(.*\S)"
    )


def has_failed(status: Column) -> Column:
    """Check whether the status indicates a failed order. Never returns null."""
    return coalesce(fold_text(status).isin(*FAILED_STATUSES), lit(False))


def total_discount() -> Column:
    """Sum an order's four discount columns, treating nulls as 0."""
    return reduce(operator.add, (coalesce(name, lit(0)) for name in DISCOUNTS))
