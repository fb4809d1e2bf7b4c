"""Test atomic multi-table commits and that only affected partitions are rewritten."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from starmart import session
from starmart.loads.merging import increment_totals, filter_new_rows, upsert_rows
from starmart.model.tables import Table, make_columns
from starmart.operators.frames import create_local_df
from starmart.sources import scratch
from tests.oracle import assert_same_rows

UNPARTITIONED_TABLE = Table(
    "plain", make_columns(day="date", count="bigint"), key=("day",)
)
PARTITIONED_TABLE = Table(
    "dated", UNPARTITIONED_TABLE.columns, key=("day",), dated_by=lambda: col("day")
)

SUNDAY, MONDAY, TUESDAY = (date(2024, 3, day) for day in (3, 4, 5))
ROWS = [(SUNDAY, 1), (MONDAY, 2), (TUESDAY, 3), (None, 4)]


@pytest.fixture
def rows_of(spark):
    return lambda *rows: create_local_df(spark, rows, UNPARTITIONED_TABLE.schema)


@pytest.fixture
def filled(store, rows_of):
    with store.change() as draft:
        draft.replace(UNPARTITIONED_TABLE, rows_of(*ROWS))
        draft.replace(PARTITIONED_TABLE, rows_of(*ROWS))
    return store


def test_new_store_returns_empty_tables_with_schema(store):
    assert store.read(PARTITIONED_TABLE).dtypes == [
        ("day", "date"),
        ("count", "bigint"),
    ]
    assert store.read(PARTITIONED_TABLE).isEmpty()


def test_current_returns_latest_release(store):
    for release_number in range(20):
        assert store.current().number == release_number
        with store.change():
            pass


def test_readers_see_changes_only_after_commit(filled, rows_of):
    snapshot_df = filled.read(UNPARTITIONED_TABLE)
    with filled.change() as draft:
        draft.replace(UNPARTITIONED_TABLE, rows_of((MONDAY, 9)))
        assert_same_rows(draft.read(UNPARTITIONED_TABLE), [(MONDAY, 9)])
        assert_same_rows(filled.read(UNPARTITIONED_TABLE), ROWS)
    assert_same_rows(filled.read(UNPARTITIONED_TABLE), [(MONDAY, 9)])
    assert_same_rows(snapshot_df, ROWS)
    assert [Path(path).name[:12] for path in filled.unused_paths()] == ["plain-000001"]


def test_failed_transaction_rolls_back(filled, rows_of):
    folders_before = filled.root.names()
    with pytest.raises(ZeroDivisionError), filled.change() as draft:
        draft.replace(UNPARTITIONED_TABLE, rows_of())
        draft.notes["loaded"] = 1 / 0
    assert_same_rows(filled.read(UNPARTITIONED_TABLE), ROWS)
    assert filled.root.names() == folders_before


def test_unused_paths_excludes_unmanaged_files_and_open_transactions(filled, rows_of):
    filled.root.create_text("notes.txt", "keep me")
    with filled.change() as draft:
        draft.append(UNPARTITIONED_TABLE, rows_of((MONDAY, 1)))
        assert filled.unused_paths() == []


def test_transaction_cleans_up_scratch_files_from_all_its_threads(spark, store):
    with store.change():
        (scratch_df,) = session.run_in_parallel(
            spark, [lambda: scratch.materialize(spark.range(3))]
        )
        path = Path(urlparse(scratch_df.inputFiles()[0]).path)
        assert path.exists()
    assert not path.exists()


def test_concurrent_write_conflict_fails_later_commit(filled, rows_of):
    with pytest.raises(FileExistsError), filled.change() as slow_writer:
        slow_writer.replace(UNPARTITIONED_TABLE, rows_of((MONDAY, 1)))
        with filled.change() as fast_writer:
            fast_writer.replace(UNPARTITIONED_TABLE, rows_of((MONDAY, 2)))
    assert_same_rows(filled.read(UNPARTITIONED_TABLE), [(MONDAY, 2)])


def test_append_matches_columns_by_name_and_keeps_existing_files(filled, rows_of):
    existing_files = set(filled.read(PARTITIONED_TABLE).inputFiles())
    with filled.change() as draft:
        draft.append(
            PARTITIONED_TABLE, rows_of((MONDAY, 7)).select("count", lit("extra"), "day")
        )
    assert_same_rows(filled.read(PARTITIONED_TABLE), [*ROWS, (MONDAY, 7)])
    assert existing_files < set(filled.read(PARTITIONED_TABLE).inputFiles())


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)
def test_compaction_merges_only_appended_folders(filled, rows_of, table):
    folders_before = set(filled.current().folders[table.name])
    with filled.change() as draft:
        for count in range(3):
            draft.append(table, rows_of((MONDAY, count)))
        draft.compact(table)
    assert_same_rows(filled.read(table), ROWS + [(MONDAY, count) for count in range(3)])
    assert len(set(draft.folders[table.name]) ^ folders_before) == 1


def test_upsert_rewrites_only_affected_partitions(filled, rows_of):
    folders_before = set(filled.current().folders[PARTITIONED_TABLE.name])
    with filled.change() as draft:
        upsert_rows(draft, PARTITIONED_TABLE, rows_of((MONDAY, 20)))
    assert_same_rows(
        filled.read(PARTITIONED_TABLE),
        [(SUNDAY, 1), (MONDAY, 20), (TUESDAY, 3), (None, 4)],
    )
    (replaced_folder,) = folders_before - set(draft.folders[PARTITIONED_TABLE.name])
    assert replaced_folder.endswith("period=2024-03-04")
    assert filled.unused_paths() == [(filled.root / replaced_folder).path]


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)
def test_increment_totals_and_filter_new_rows_match_null_keys(filled, rows_of, table):
    with filled.change() as draft:
        increment_totals(draft, table, rows_of((SUNDAY, -1), (None, 1)))
        assert_same_rows(draft.read(table), [(MONDAY, 2), (TUESDAY, 3), (None, 5)])
        assert_same_rows(filter_new_rows(draft, table, rows_of(*ROWS)), [(SUNDAY, 1)])


@pytest.mark.parametrize(
    ("grain", "period"),
    [("day", "2024-03-05"), ("week", "2024-03-04"), ("month", "2024-03-01")],
)
def test_store_keeps_initial_partition_grain(store, configure, rows_of, grain, period):
    for configured_grain in (grain, "month", "day"):
        configure({session.PARTITION_GRAIN_CONF: configured_grain})
        with store.change() as draft:
            draft.append(PARTITIONED_TABLE, rows_of(*ROWS))
    assert store.current().periods_between(PARTITIONED_TABLE, TUESDAY, TUESDAY) == {
        period
    }


def test_scratch_uses_shared_dir_and_clears_only_its_own_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_folders_by_application", {})
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, name, default: str(tmp_path)
    )
    (tmp_path / "of_another_job").touch()
    (scratch_file,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert str(tmp_path) in scratch_file
    scratch.clear_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["of_another_job"]


def test_scratch_requires_shared_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_folders_by_application", {})
    monkeypatch.setattr(scratch, "is_local", lambda spark: False)
    monkeypatch.setattr(type(spark.conf), "get", lambda self, name, default: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(spark, "table")


def test_bloom_filter_overhead_is_small_for_small_files(spark, store):
    baseline_table = Table("bare", make_columns(customer="string"))
    bloom_table = Table("filtered", baseline_table.columns, bloom_filters=("customer",))
    with store.change() as draft:
        for table in (baseline_table, bloom_table):
            draft.replace(
                table, spark.range(0, 300, 1, 1).selectExpr("string(id) AS customer")
            )
    size_without_filter, size_with_filter = (
        Path(urlparse(store.read(table).inputFiles()[0]).path).stat().st_size
        for table in (baseline_table, bloom_table)
    )
    assert 300 < size_with_filter - size_without_filter < 4096
