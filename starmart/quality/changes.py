"""An audit trail of what each order update changed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, max_by, struct, when

from starmart.functions.measures import MONEY_SUM_TYPE
from starmart.operators.ordering import with_preceding_value
from starmart.operators.skew import skew_aware_semi_join
from starmart.sources.scratch import materialize

TRACKED_FIELDS = ("order_placed_at", "order_status", "restaurant_id", "total")


def order_change_log(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Diff each distinct update against the order's previous update, or else its last source record."""
    version = struct(*TRACKED_FIELDS)
    updates = materialize(
        updates.select("order_id", "update_seq", *TRACKED_FIELDS).distinct()
    )
    originals = materialize(
        skew_aware_semi_join(orders, updates, ["order_id"])
        .groupBy("order_id")
        .agg(max_by(version, "src_pos").alias("version"))
    )
    # Original records have a null update_seq, so they sort before their updates.
    versions = updates.select(
        "order_id", "update_seq", version.alias("version")
    ).unionByName(originals, allowMissingColumns=True)
    with_previous = with_preceding_value(
        versions, ["order_id"], ["update_seq"], col("version"), "previous"
    )

    new, old = col("version"), col("previous")
    changed_fields = concat_ws(
        ",", *(when(~new[name].eqNullSafe(old[name]), name) for name in TRACKED_FIELDS)
    )
    change_type = (
        when(old.isNull(), "new").when(new == old, "same").otherwise("changed")
    )
    delta = coalesce(new["total"], lit(0)) - coalesce(old["total"], lit(0))
    return with_previous.filter(col("update_seq").isNotNull()).select(
        "update_seq",
        "order_id",
        change_type.alias("change_type"),
        when(new != old, changed_fields).alias("changed_fields"),
        delta.cast(MONEY_SUM_TYPE).alias("total_delta"),
    )
