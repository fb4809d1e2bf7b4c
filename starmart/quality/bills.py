"""Reconciliation of order totals against their bill components."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starmart.functions.measures import MONEY_SUM_TYPE
from starmart.functions.orders import total_discount
from starmart.operators.frames import prevent_filter_pushdown
from starmart.plans.marts import order_date


def find_bill_mismatches(
    orders: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return the orders whose total differs from subtotal plus packaging minus discounts.

    Null charges and discounts are treated as 0. Orders without a subtotal or total are skipped.
    """
    expected = (
        col("bill_subtotal") + coalesce("packaging_charges", lit(0)) - total_discount()
    )
    bills = orders.select(
        "order_id",
        "restaurant_id",
        order_date(),
        "total",
        expected.cast(MONEY_SUM_TYPE).alias("expected_total"),
    )
    return (
        prevent_filter_pushdown(bills, "expected_total")
        .withColumn(
            "difference", (col("total") - col("expected_total")).cast(MONEY_SUM_TYPE)
        )
        .filter(F.abs("difference") > tolerance)
    )
