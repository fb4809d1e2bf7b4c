"""Customer analytics: RFM scoring, cohort retention and discount usage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    min_by,
    months_between,
    posexplode,
    struct,
    to_date,
    unix_date,
    when,
)

from starmart.functions.measures import (
    MONEY_SUM_TYPE,
    money_sum,
    ratio,
    rounded_percent,
)
from starmart.functions.orders import total_discount
from starmart.functions.times import month_start
from starmart.operators.ordering import with_running_total
from starmart.plans import marts
from starmart.sources.scratch import materialize

SCORE_LEVELS = 5


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value.

    A score is the customer's quintile, based on how many customers rank strictly lower, so ties get
    the same score. This needs only four exact quantiles per metric and avoids a global sort of the
    customers.
    """
    customers = materialize(
        orders.groupBy("customer_id").agg(
            F.max(to_date("order_placed_at")).alias("last_date"),
            count("*").alias("orders"),
            money_sum(coalesce("total", lit(0))).alias("revenue"),
        )
    )
    num_customers, max_day = customers.select(
        count("*"), F.max(unix_date("last_date"))
    ).first()
    metrics = {
        "r_score": unix_date("last_date"),
        "f_score": col("orders"),
        "m_score": col("revenue"),
    }
    thresholds = _score_thresholds(customers, list(metrics.values()), num_customers)
    scores = [
        sum(
            ((metric > t).cast("int") for t in thresholds.get(index, ())), lit(1)
        ).alias(name)
        for index, (name, metric) in enumerate(metrics.items())
    ]
    recency = lit(max_day).cast("int") - unix_date("last_date")
    return customers.select(
        "customer_id", recency.alias("recency_days"), "orders", "revenue", *scores
    )


def _score_thresholds(
    customers: DataFrame, metrics: list[Column], num_customers: int
) -> dict[int, list]:
    """Return quintile thresholds by metric index. Each threshold exceeded adds one to the score."""
    values = array(*(metric.cast(MONEY_SUM_TYPE) for metric in metrics))
    counts = customers.select(posexplode(values).alias("measure", "value"))
    counts = materialize(counts.groupBy("measure", "value").count())
    cumulative = with_running_total(
        counts, ["measure"], ["value"], col("count"), "at_most"
    )
    thresholds = [
        F.min(
            when(col("at_most") * SCORE_LEVELS >= level * num_customers, col("value"))
        )
        for level in range(1, SCORE_LEVELS)
    ]
    return dict(cumulative.groupBy("measure").agg(array(*thresholds)).collect())


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""
    activity = orders.groupBy(
        "customer_id", month_start("order_placed_at").alias("month")
    ).agg(F.sum("total").alias("revenue"))
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return (
        activity.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("customers"), money_sum("revenue").alias("revenue"))
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "months_since",
            "customers",
            "cohort_size",
            rounded_percent(col("customers"), col("cohort_size")).alias(
                "retention_pct"
            ),
            "revenue",
        )
    )


def discount_usage(orders: DataFrame) -> DataFrame:
    """Aggregate customers, first orders, discount amount and revenue by month and offer.

    When identifying a customer's first order, timestamp ties are broken by source position.
    """
    offer_keys = ["order_month", "discount_construct"]
    per_customer = materialize(
        orders.withColumn("order_month", month_start("order_placed_at"))
        .groupBy("customer_id", *offer_keys)
        .agg(
            *marts.sales(),
            F.sum("bill_subtotal").alias("subtotal"),
            F.sum(total_discount()).alias("discount"),
            F.min(struct("order_placed_at", "src_pos")).alias("earliest"),
        )
    )
    first_orders = (
        per_customer.groupBy("customer_id")
        .agg(min_by(struct(*offer_keys), "earliest").alias("offer"))
        .select("offer.*", lit(True).alias("won_customer"))
    )
    return (
        per_customer.unionByName(first_orders, allowMissingColumns=True)
        .groupBy(*offer_keys)
        .agg(
            F.sum("orders").alias("orders"),
            count("customer_id").alias("customers"),
            count("won_customer").alias("first_orders"),
            *(
                money_sum(name).alias(name)
                for name in ("subtotal", "discount", "revenue")
            ),
        )
        .withColumn("discount_rate", ratio(col("discount"), col("subtotal")))
    )
