"""App events in the purchase funnel."""

from pyspark.sql import Column
from pyspark.sql.functions import col

PRODUCT_VIEW = "product_view"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"


def is_event(*names: str) -> Column:
    """Check whether ``event_name`` exactly matches one of the given names."""
    return col("event_name").isin(*names)
