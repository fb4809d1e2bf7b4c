"""End-to-end CLI tests, from CSV ingestion to reports."""

import json
import re
import uuid
from decimal import Decimal
from pathlib import Path

import pytest

from starmart import cli
from starmart.loads.warehouse import Warehouse
from starmart.model.layouts import EVENTS, ORDERS, REVIEWS, SURVEY
from starmart.model.tables import FACT_APP_EVENTS
from starmart.sources.store import TableStore
from tests import samples
from tests.oracle import assert_same_rows

RECORDS = {
    SURVEY: [samples.response()],
    ORDERS: [
        samples.order("o1", total="10", distance_text="2km"),
        samples.order("o2", total="5"),
    ],
    EVENTS: [samples.event("u1"), samples.event(None)],
    REVIEWS: [samples.review("A", "good café")],
}


@pytest.fixture
def starmart(spark, tmp_path):
    """Provide a CLI runner that targets one temporary warehouse and returns the exit code."""
    target_args = ["--target", tmp_path / "dw", "--namespace", f"dw_{uuid.uuid4().hex}"]

    def run(command, *args) -> int:
        argv = [command, *args, *([] if command == "query" else target_args)]
        return cli.run(spark, cli.build_parser().parse_args(list(map(str, argv))))

    return run


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    for layout, records in RECORDS.items():
        path = tmp_path / "inbox" / f"{layout.subject}.csv"
        path.write_bytes(samples.to_csv_bytes(layout, records))
    return tmp_path / "inbox"


@pytest.fixture
def data_dir(tmp_path) -> str:
    tables = {layout.raw_table: records for layout, records in RECORDS.items()}
    updates = [samples.order("o2", total="7")]
    return samples.write_tables(tmp_path / "raw", raw_order_updates=updates, **tables)


def test_published_views_reflect_updates_and_appends(
    spark, starmart, inbox, data_dir, capsys
):
    marts_namespace = f"marts_{uuid.uuid4().hex}"
    assert starmart("publish-marts", "--marts", marts_namespace) == 0
    assert starmart("refresh", "--orders", inbox / "orders.csv") == 0
    starmart("update-orders", f"{data_dir}/raw_order_updates.parquet")
    for batch_id in (1, 2, 2, 3):
        starmart("append-events", inbox / "events.csv", "--batch", batch_id)
    starmart("compact")
    assert spark.sql(f"SELECT revenue FROM {marts_namespace}.v_revenue_daily").first()[
        0
    ] == Decimal(17)
    assert_same_rows(
        spark.sql(f"SELECT events FROM {marts_namespace}.v_event_funnel"), [[6]]
    )

    capsys.readouterr()
    starmart("unused-paths")
    assert "/orders/fact_orders-000001-" in capsys.readouterr().out


def test_rejected_subject_returns_nonzero_exit_code(spark, starmart, inbox, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "dw"))
    source_args = ("--events", inbox / "events.csv")
    assert starmart("refresh", *source_args) == 0
    assert starmart("refresh", *source_args, "--require-users") == 1
    assert warehouse.read(FACT_APP_EVENTS).count() == 2
    assert starmart("refresh", *source_args, "--require-users", "--afresh") == 1
    assert warehouse.read(FACT_APP_EVENTS).count() == 0


def test_refresh_uploads_skips_subjects_without_valid_file(
    spark, starmart, inbox, tmp_path
):
    starmart("refresh", "--events", inbox / "events.csv")
    (inbox / "events.csv").write_bytes(b"")
    assert starmart("refresh-uploads", inbox) == 0
    counts = Warehouse(spark, str(tmp_path / "dw")).row_counts()
    assert (counts["fact_orders"], counts["fact_app_events"]) == (2, 2)
    with pytest.raises(SystemExit, match="no usable upload"):
        starmart("refresh-uploads", inbox / "events.csv")


def test_review_reload_export_marts_and_archive_commands(
    spark, starmart, inbox, tmp_path
):
    source_args = ("--orders", inbox / "orders.csv")
    assert starmart("review-reload", *source_args, "--report", tmp_path / "report") == 0
    report_df = spark.read.parquet(str(tmp_path / "report" / "fact_orders"))
    assert_same_rows(
        report_df.select("change", "new.order_id"), [("added", "o1"), ("added", "o2")]
    )
    starmart("refresh", *source_args)
    assert starmart("export-marts", "--folder", tmp_path / "marts") == 0
    assert (
        spark.read.parquet(
            str(tmp_path / "marts" / "current" / "v_orders_base")
        ).count()
        == 2
    )
    assert starmart("archive", tmp_path / "cold", "--before", "2025-01-01") == 0
    assert Warehouse(spark, str(tmp_path / "cold")).row_counts()["fact_orders"] == 2


@pytest.mark.parametrize("job", cli.STREAMS)
def test_stream_processes_available_data_and_stops(
    spark, starmart, data_dir, tmp_path, job
):
    assert starmart("stream", job, "--data", data_dir) == 0
    store_dir = "orders" if job == "order_updates" else f"streams/{job}"
    metadata = TableStore(spark, str(tmp_path / "dw" / store_dir)).current().notes
    assert metadata == {f"last_batch_of_{job}": 0}


def test_runs_query_by_name(starmart, data_dir, capsys):
    assert starmart("query", "dim_user", "--data", data_dir) == 0
    assert "CLK_U2" in capsys.readouterr().out
