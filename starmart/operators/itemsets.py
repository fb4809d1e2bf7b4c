"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so a few copies of one large basket produce exponentially many
itemsets. This module grows itemsets one item at a time instead, as in Agrawal and Srikant's Apriori
(1994): only frequent itemsets are extended, and only with frequent items later in the same basket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    element_at,
    explode,
    lit,
    sequence,
    sort_array,
)

from starmart.operators.frames import union_all
from starmart.operators.skew import lookup
from starmart.sources.scratch import materialize


def frequent_itemsets(
    baskets: DataFrame, min_support_count: int, max_size: int
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` items present in at least ``min_support_count`` baskets.

    Each input row has a unique ``basket_id``, an array of distinct ``items`` and the number of
    ``baskets`` it represents. The input is read twice. Each output row has the sorted ``items``,
    their support count in ``baskets``, and the single-item support counts in ``item_baskets``.
    """
    basket_items = baskets.select(
        "basket_id", "baskets", explode("items").alias("item")
    )
    frequent_items = _filter_frequent(
        basket_items, "item", min_support_count
    ).withColumnRenamed("baskets", "count")
    occurrences = _build_singleton_itemsets(
        lookup(basket_items, frequent_items, ["item"], "left_semi")
    )

    levels = []
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(occurrences)
        levels.append(_filter_frequent(candidates, "set", min_support_count))
        if size < max_size:
            extensible = candidates.filter(col("used") < F.size("basket"))
            frequent_sets = levels[-1].select("set")
            occurrences = materialize(
                lookup(extensible, frequent_sets, ["set"], "left_semi")
            )

    itemset_items = union_all(levels).withColumn("item", explode("set"))
    return (
        lookup(itemset_items, frequent_items, ["item"])
        .groupBy(col("set").alias("items"), "baskets")
        .agg(sort_array(collect_list("count")).alias("item_baskets"))
    )


def _filter_frequent(
    candidates: DataFrame, key: str, min_support_count: int
) -> DataFrame:
    counts = candidates.groupBy(key).agg(F.sum("baskets").alias("baskets"))
    return materialize(counts.filter(col("baskets") >= min_support_count))


def _build_singleton_itemsets(basket_items: DataFrame) -> DataFrame:
    """Build a singleton ``set`` per item, with its ``basket`` and 1-based position (``used``)."""
    baskets = basket_items.groupBy("basket_id", "baskets").agg(
        sort_array(collect_list("item")).alias("basket")
    )
    return _extend_itemsets(
        materialize(baskets.filter(F.size("basket") > 1)).withColumns(
            {"set": F.slice("basket", 1, 0), "used": lit(0)}
        )
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend each itemset by one item, emitting a row per basket item after position ``used``."""
    return (
        occurrences.filter(col("used") < F.size("basket"))
        .withColumn("used", explode(sequence(col("used") + 1, F.size("basket"))))
        .withColumn("set", array_append("set", element_at("basket", col("used"))))
    )
