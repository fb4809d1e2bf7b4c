"""Test the physical plan properties that determine how queries scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from starmart.loads.stars import load_subject
from starmart.loads.warehouse import ORDERS_STAR, Warehouse
from starmart.operators.frames import explode_range
from starmart.plans.views import publish_views
from starmart.registry import get_all_queries
from tests.plans import get_explain_output
from tests.samples import create_dataframe, order

QUERIES = get_all_queries()


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the plans of materialized intermediate results, which the final plan omits."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        plans.append(get_explain_output(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


@pytest.fixture
def plan_of(spark, small_dir):
    return lambda name, *mode: get_explain_output(
        QUERIES[name](spark, small_dir), *mode
    )


@pytest.mark.parametrize(
    "name",
    [
        "fact_orders",
        "distance_items_dist",
        "order_bill_mismatches",
        "required_field_violations",
        "csv_file_intake_check",
        "orders_csv_read",
    ],
)
def test_cleaning_avoids_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python", plan_of(name))


def test_mart_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("revenue_daily", "formatted")
    assert re.search(r"PushedFilters: .*IsNotNull\(order_id\)", plan)
    (schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    read_columns = {column.partition(":")[0] for column in schema.split(",")}
    assert read_columns == {
        "order_id",
        "restaurant_id",
        "customer_id",
        "order_placed_at",
        "total",
    }


def test_filter_does_not_reparse_order_timestamp(plan_of):
    assert plan_of("revenue_daily").count("gettimestamp") == 1


@pytest.mark.parametrize(
    "name", ["dim_customer", "dim_time", "dim_user", "customer_rfm_scores"]
)
def test_numbering_and_ranking_avoid_single_partition_shuffle(
    plan_of, written_plans, name
):
    all_plans = plan_of(name) + "".join(written_plans)
    assert "Exchange" in all_plans and "SinglePartition" not in all_plans


def test_windows_without_hot_keys_materialize_only_aggregates(plan_of, written_plans):
    assert "Window" in plan_of("event_transitions") + "".join(written_plans)
    assert all("Aggregate" in plan for plan in written_plans)


def test_latest_orders_uses_one_top_k_and_pushes_down_restaurant_filter(
    plan_of, written_plans
):
    assert re.search(
        r"PushedFilters: .*In\(restaurant_id", plan_of("latest_orders", "formatted")
    )
    (top_k_plan,) = written_plans
    assert "TakeOrderedAndProject" in top_k_plan and "Exchange" not in top_k_plan


def test_explode_range_distributes_large_range_across_partitions(spark):
    numbers_df = explode_range(spark.range(1), lit(5), lit(100_004), "number")
    partition_stats = (
        numbers_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum("number"))
        .collect()
    )
    assert sum(total for *_, total in partition_stats) == sum(range(5, 100_005))
    assert max(row_count for _, row_count, _ in partition_stats) < 20_000


@pytest.mark.parametrize(
    "name",
    [
        "latest_orders",
        "latest_daily_revenue",
        "top_areas",
        "latest_distance_items",
        "latest_event_counts",
        "restaurant_leaderboard",
    ],
)
def test_top_k_reports_avoid_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["top_restaurants_per_area", "restaurant_recommendations"]
)
def test_top_k_per_group_applies_limit_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .* Partial", plan_of(name))


def test_sentiment_adds_no_shuffle_to_deduplication(plan_of):
    plan = plan_of("fact_reviews")
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["orders_base", "fact_app_events"])
def test_small_dimension_join_does_not_shuffle_fact_table(plan_of, name):
    assert "hashpartitioning" not in plan_of(name)


def test_large_dimension_is_not_broadcast(plan_of, as_if_huge):
    assert "SortMergeJoin" in plan_of("fact_app_events")


def test_views_allow_aqe_skew_join_on_hot_restaurant_key(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    records = [
        order(f"o{n}", total=str(n), order_placed_at=f"1:00 PM, May {1 + n % 30} 2024")
        for n in range(2000)
    ]
    warehouse = Warehouse(spark, str(tmp_path / "dw"), "dw_hot")
    warehouse.create()
    load_subject(
        warehouse, ORDERS_STAR, create_dataframe(spark, ORDERS_STAR.layout, records)
    )
    publish_views(spark, "dw_hot", "dw_hot_mart", str(tmp_path / "marts"))
    ranking_df = spark.table("dw_hot_mart.v_top_restaurants")
    assert ranking_df.collect()[0]["orders"] == 2000
    assert "skew=true" in get_explain_output(ranking_df)
    assert "Subquery" not in get_explain_output(ranking_df)
