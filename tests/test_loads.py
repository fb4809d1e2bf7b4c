"""Test full loads: constraints, reruns, subject isolation, restarts and the catalog."""

import uuid
from dataclasses import replace
from datetime import date
from itertools import groupby
from pathlib import Path

import pytest

from starmart.loads import lookups
from starmart.loads.stars import LoadOptions, load_subject
from starmart.loads.warehouse import (
    EVENTS_STAR,
    ORDERS_STAR,
    REVIEWS_STAR,
    SUBJECTS,
    SURVEY_STAR,
    Warehouse,
)
from starmart.model import tables
from starmart.operators.sentiment import make_lexicon_scorer
from starmart.plans import dimensions, facts, queries, views
from starmart.quality.constraints import count_violations
from tests.oracle import assert_matches_sql
from tests.samples import (
    LEXICON,
    to_csv_bytes,
    event,
    create_dataframe,
    order,
    response,
    review,
    write_tables,
)

VALID_RECORDS = {
    SURVEY_STAR: [
        response(gender="x" * 10 + "  "),
        response(age="old", gender="x" * 11),
    ],
    ORDERS_STAR: [
        order("o1", total="99999999.994", restaurant_name="A"),
        order("o1", customer_id=None, total="1e9", restaurant_name="B" * 201),
    ],
    EVENTS_STAR: [event("u1", event_type=" " * 101), event(None, amount="inf")],
    REVIEWS_STAR: [
        review("a" * 46),
        review("a" * 47, None),
        review("b", None, score="1e10"),
    ],
}
VALID_ROW_COUNTS = {table.name: 1 for subject in SUBJECTS for table in subject.tables}
VALID_ROW_COUNTS |= {"dim_user": 2, "fact_app_events": 2}

VIOLATION_CASES = [
    (SURVEY_STAR, response(gender="x" * 11), {"dim_customer": {"oversize": 1}}),
    (SURVEY_STAR, response(age="2147483648"), {"dim_customer": {"oversize": 1}}),
    (ORDERS_STAR, order("o1"), {"fact_orders": {"repeated_key": 1}}),
    (ORDERS_STAR, order("o2", total="-99999999.995"), {"fact_orders": {"oversize": 1}}),
    (
        ORDERS_STAR,
        order(None, customer_id="c" * 97),
        {"dim_customer_orders": {"oversize": 1}},
    ),
    (
        ORDERS_STAR,
        order(None, restaurant_id="r" * 101),
        {"dim_restaurant": {"oversize": 1}},
    ),
    (
        ORDERS_STAR,
        order(None, restaurant_name="0" * 201),
        {"dim_restaurant": {"oversize": 1}},
    ),
    (EVENTS_STAR, event("u" * 51), {"dim_user": {"oversize": 1}}),
    (
        EVENTS_STAR,
        event("u1", session_id="2147483647.5"),
        {"fact_app_events": {"oversize": 1}},
    ),
    (REVIEWS_STAR, review("b", score="1e10"), {"fact_reviews": {"oversize": 1}}),
]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "the team's warehouse"), f"dw_{uuid.uuid4().hex}"
    )


@pytest.fixture
def options(spark, tmp_path) -> LoadOptions:
    scorer = make_lexicon_scorer(create_dataframe(spark, "sentiment_lexicon", LEXICON))
    return LoadOptions(str(tmp_path / "staging"), scorer)


@pytest.fixture
def sources(spark) -> dict:
    return {
        subject.name: create_dataframe(spark, subject.layout, records)
        for subject, records in VALID_RECORDS.items()
    }


def catalog_counts(warehouse: Warehouse) -> dict[str, int]:
    return {
        name: warehouse.spark.table(f"{warehouse.namespace}.{name}").count()
        for name in VALID_ROW_COUNTS
    }


@pytest.mark.parametrize(("subject", "fault", "violations"), VIOLATION_CASES)
def test_rejected_load_preserves_existing_tables(
    spark, warehouse, options, sources, subject, fault, violations
):
    assert (
        load_subject(warehouse, subject, sources[subject.name], options).status
        == "loaded"
    )
    previous_release = warehouse.store(subject).current()
    invalid_df = create_dataframe(
        spark, subject.layout, [*VALID_RECORDS[subject], fault]
    )
    report = load_subject(warehouse, subject, invalid_df, options)
    assert (report.status, report.violations) == ("rejected", violations)
    assert warehouse.store(subject).current().folders == previous_release.folders
    assert len(previous_release.store.root.names()) == len(subject.tables)


def test_not_null_option_flags_null_user_id(warehouse, sources):
    options = LoadOptions(not_null={"dim_user": ["user_id"]})
    report = load_subject(warehouse, EVENTS_STAR, sources["events"], options)
    assert report.violations == {"dim_user": {"null_value": 1}}


def test_null_keys_and_unresolved_foreign_keys_are_violations(sources):
    users_df = dimensions.dim_user(sources["events"])
    events_df = facts.fact_app_events(sources["events"], users_df)
    invalid_tables = {
        tables.DIM_USER: users_df.replace("CLK_U1", None),
        tables.FACT_APP_EVENTS: events_df,
    }
    expected = {"dim_user": {"null_key": 1}, "fact_app_events": {"unresolved_key": 1}}
    assert count_violations(invalid_tables) == expected


def test_sql_readers_see_consistent_release_after_each_catalog_statement(
    spark, warehouse, tmp_path, monkeypatch
):
    def load_order(number: int) -> None:
        record = order(f"o{number}", restaurant_id=f"r{number}")
        load_subject(
            warehouse,
            ORDERS_STAR,
            create_dataframe(spark, ORDERS_STAR.layout, [record]),
        )

    mart_namespace = f"{warehouse.namespace}_mart"
    warehouse.create()
    load_order(1)
    views.publish_views(
        spark, warehouse.namespace, mart_namespace, str(tmp_path / "marts")
    )
    original_sql = spark.sql
    snapshots = []
    fail_patterns = []

    def execute_and_snapshot(statement: str):
        if any(pattern in statement.partition(" AS ")[0] for pattern in fail_patterns):
            raise KeyboardInterrupt
        result = original_sql(statement)
        snapshots.append(
            [
                row["order_id"]
                for row in spark.table(f"{mart_namespace}.v_orders_base").collect()
            ]
        )
        return result

    monkeypatch.setattr(spark, "sql", execute_and_snapshot)
    fail_patterns.append("orders_release")
    with pytest.raises(KeyboardInterrupt):
        load_order(2)
    assert snapshots and all(order_ids == ["o1"] for order_ids in snapshots)
    fail_patterns.clear()
    # The next load first syncs the catalog to the release committed by the interrupted load.
    load_order(3)
    assert [order_ids for order_ids, _ in groupby(snapshots)] == [
        ["o1"],
        ["o2"],
        ["o3"],
    ]


def get_scanned_periods(df) -> set[str]:
    return {Path(path).parent.name.removeprefix("period=") for path in df.inputFiles()}


def test_date_range_lookup_prunes_partitions(spark, store, small_dir):
    with store.change() as draft:
        draft.replace(tables.FACT_ORDERS, queries.fact_orders(spark, small_dir))
    orders_df = lookups.get_orders_between(draft, date(2024, 2, 29), date(2024, 3, 1))
    assert get_scanned_periods(orders_df) == {"2024-02-29", "2024-03-01"}


def test_latest_event_counts_scans_only_latest_partitions(spark, store, small_dir):
    with store.change() as draft:
        draft.replace(tables.FACT_APP_EVENTS, queries.fact_app_events(spark, small_dir))
    latest_df = lookups.latest_event_counts(draft)
    assert_matches_sql(latest_df, "latest_event_counts", small_dir, ordered=True)
    assert (
        len(get_scanned_periods(latest_df))
        <= 6
        < len(draft.stored_periods(tables.FACT_APP_EVENTS))
    )
