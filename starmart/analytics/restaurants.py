"""Restaurant analytics: trends, rankings, change history and entity resolution.

Orders are pre-aggregated to limit skew, so even the busiest restaurant contributes at most one row
per day to a window partition.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    last,
    lead,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
)

from starmart.functions.measures import MONEY_SUM_TYPE, ratio
from starmart.model.layouts import ORDERS
from starmart.model.tables import RESTAURANT_ATTRIBUTES
from starmart.operators.frames import all_of, null_safe_join
from starmart.operators.graphs import connected_components
from starmart.operators.ordering import with_running_total
from starmart.operators.skew import lookup
from starmart.plans import marts
from starmart.plans.records import parse_records
from starmart.sources.scratch import materialize

_DURATIONS = {"kitchen": "kpt_duration", "wait": "rider_wait_time"}
_PERCENTILES = (50, 90)


def rolling_revenue(orders: DataFrame) -> DataFrame:
    """Compute daily, trailing 7-day, prior 7-day and cumulative revenue per restaurant."""
    date_window = Window.partitionBy("restaurant_id").orderBy(unix_date("order_date"))

    def sum_revenue(window: WindowSpec) -> Column:
        return F.sum("revenue").over(window).cast(MONEY_SUM_TYPE)

    daily_sales = orders.groupBy("restaurant_id", marts.order_date()).agg(
        *marts.sales()
    )
    return daily_sales.withColumns(
        {
            "revenue_7d": sum_revenue(date_window.rangeBetween(-6, 0)),
            "revenue_prior_7d": sum_revenue(date_window.rangeBetween(-13, -7)),
            "revenue_to_date": sum_revenue(
                date_window.rangeBetween(Window.unboundedPreceding, 0)
            ),
        }
    )


def top_per_area(
    orders: DataFrame, restaurants: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` restaurants by revenue per area, with their share of area revenue."""
    area_keys = ["city", "subzone"]
    restaurant_sales = materialize(
        marts.restaurant_sales(orders, restaurants).filter(col("revenue").isNotNull())
    )
    # Compute area totals outside the window so Spark can apply the top-N limit before the shuffle.
    area_totals = restaurant_sales.groupBy(*area_keys).agg(
        F.sum("revenue").alias("area_revenue")
    )
    window = Window.partitionBy(*area_keys).orderBy(desc("revenue"), "restaurant_id")
    top_restaurants = restaurant_sales.withColumn(
        "area_rank", row_number().over(window)
    ).filter(col("area_rank") <= top_n)
    return null_safe_join(top_restaurants, area_totals, area_keys).select(
        *area_keys,
        "area_rank",
        "restaurant_id",
        "restaurant_name",
        "orders",
        "revenue",
        ratio(col("revenue"), col("area_revenue")).alias("area_share"),
    )


def duration_percentiles(orders: DataFrame) -> DataFrame:
    """Compute the exact, interpolated p50 and p90 of kitchen and rider wait time per restaurant.

    Percentiles come from cumulative value counts, so no task holds all of a restaurant's orders.
    """
    group_keys = ["restaurant_id", "duration"]
    counts = materialize(
        orders.unpivot(
            "restaurant_id", list(_DURATIONS.values()), "duration", "minutes"
        )
        .groupBy(*group_keys, "minutes")
        .count()
    )
    non_null_count = when(col("minutes").isNotNull(), col("count")).otherwise(0)
    group_sizes = materialize(
        counts.groupBy(*group_keys).agg(F.sum(non_null_count).alias("size"))
    )
    cumulative = with_running_total(
        counts, group_keys, ["minutes"], non_null_count, "up_to"
    )
    ranked = lookup(cumulative, group_sizes, group_keys)

    def percentile(column: str, percent: int) -> Column:
        # Zero-based rank of the percentile in the sorted values, scaled by 100 to stay an integer.
        scaled_rank = (col("size") - 1) * percent
        is_metric = col("duration") == column

        def value_at(rank: Column) -> Column:
            return F.min(when(is_metric & (col("up_to") * 100 > rank), col("minutes")))

        lower = value_at(scaled_rank)
        upper = value_at(scaled_rank + 99)
        fraction = F.max(when(is_metric, scaled_rank % 100)).cast("decimal(2,0)") / 100
        return (lower + (upper - lower) * fraction).cast("double")

    order_count = when(col("duration") == _DURATIONS["kitchen"], col("count"))
    return ranked.groupBy("restaurant_id").agg(
        F.sum(order_count).alias("orders"),
        *(
            percentile(column, percent).alias(f"{name}_p{percent}")
            for name, column in _DURATIONS.items()
            for percent in _PERCENTILES
        ),
    )


def build_scd2_history(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each restaurant's name and area.

    ``orders`` must have the name and area as recorded on each order. Each day uses its most
    frequent name, city and subzone combination, so an occasional typo doesn't create a version.
    ``valid_to`` is exclusive and equals the next version's ``valid_from``.
    """
    state = struct(*RESTAURANT_ATTRIBUTES)
    daily = (
        orders.dropna(subset=list(RESTAURANT_ATTRIBUTES))
        .groupBy("restaurant_id", marts.order_date(), *RESTAURANT_ATTRIBUTES)
        .count()
        .groupBy("restaurant_id", "order_date")
        .agg(
            min_by(state, struct(-col("count"), state)).alias("state"),
            F.sum("count").alias("orders"),
        )
    )
    date_window = Window.partitionBy("restaurant_id").orderBy("order_date")
    version_window = Window.partitionBy("restaurant_id").orderBy("version")
    return (
        daily.withColumn(
            "changed", ~col("state").eqNullSafe(lag("state").over(date_window))
        )
        .withColumn("version", count_if("changed").over(date_window).cast("int"))
        .groupBy("restaurant_id", "version", "state")
        .agg(F.min("order_date").alias("valid_from"), F.sum("orders").alias("orders"))
        .select(
            "restaurant_id",
            "version",
            "state.*",
            "valid_from",
            lead("valid_from").over(version_window).alias("valid_to"),
            "orders",
        )
    )


def revenue_by_area_as_ordered(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by each restaurant's area as of the order date.

    ``history`` is the output of ``build_scd2_history``. The marts instead attribute all of a
    restaurant's revenue to one area, including revenue from before it moved there. Orders that
    predate a restaurant's first version have a null area.
    """
    daily_sales = orders.groupBy("restaurant_id", marts.order_date()).agg(
        *marts.sales()
    )
    area_updates = history.select(
        "restaurant_id",
        col("valid_from").alias("order_date"),
        struct("city", "subzone").alias("area"),
    )
    date_window = Window.partitionBy("restaurant_id").orderBy("order_date")
    return (
        daily_sales.unionByName(area_updates, allowMissingColumns=True)
        .withColumn("area", last("area", ignorenulls=True).over(date_window))
        .groupBy("area.city", "area.subzone")
        .agg(*marts.sales_aggregates())
    )


def resolve_identities(raw_orders: DataFrame) -> DataFrame:
    """Group restaurant ids into businesses by transitive matching on name and area."""
    variant_counts = raw_orders.groupBy("restaurant_id", *RESTAURANT_ATTRIBUTES).count()
    match_keys = materialize(
        parse_records(variant_counts, ORDERS)
        .filter(col("restaurant_id").isNotNull())
        .groupBy(
            "restaurant_id",
            *(F.lower(name).alias(name) for name in RESTAURANT_ATTRIBUTES),
        )
        .agg(F.sum("count").alias("records"))
    )
    valid = match_keys.filter(all_of(col(name) != "" for name in RESTAURANT_ATTRIBUTES))
    # Linking each id to its match key's minimum id gives the same components as linking all pairs.
    min_ids = valid.groupBy(*RESTAURANT_ATTRIBUTES).agg(
        F.min("restaurant_id").alias("first_id")
    )
    edges = lookup(valid, materialize(min_ids), RESTAURANT_ATTRIBUTES)
    components = connected_components(edges.select("restaurant_id", "first_id"))

    members = materialize(
        match_keys.groupBy("restaurant_id")
        .agg(F.sum("records").alias("records"))
        .join(components, col("restaurant_id") == col("node"), "left")
        .withColumn("group_id", coalesce("component", "restaurant_id"))
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("records").alias("group_records")
    )
    return lookup(
        members.select("restaurant_id", "group_id"), materialize(groups), ["group_id"]
    )
