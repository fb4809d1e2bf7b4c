"""Test upload parsing against a character-by-character reference parser."""

import pytest
from starmart.model.layouts import ORDERS, REVIEWS, SUBJECT_LAYOUTS
from starmart.sources import queries, uploads
from starmart.sources.raw import read_uploads
from starmart.streaming.queries import stream_event_files_ingest
from tests import brute_force, samples
from tests.oracle import assert_same_rows, sql_records


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def verdicts(data_dir) -> list[tuple]:
    """Return the expected (file_id, subject, status, record count) for each upload."""
    return [
        (
            file["file_id"],
            file["subject"],
            status,
            len(records) if status == "ok" else None,
        )
        for file in samples.read_records(data_dir, "landing_files")
        for status, records in [
            brute_force.read_upload(file["subject"], file["file_bytes"])
        ]
    ]


@pytest.fixture
def unpacked_dir(data_dir, tmp_path) -> str:
    """Write the parsed upload records as raw tables and return their directory."""
    tables = {
        layout.raw_table: brute_force.read_uploaded_records(data_dir, layout.subject)
        for layout in SUBJECT_LAYOUTS
    }
    return samples.write_tables(tmp_path, **tables)


def test_upload_validation_matches_reference(spark, data_dir, verdicts):
    assert_same_rows(queries.csv_file_intake_check(spark, data_dir), verdicts)


def test_edge_case_uploads_cover_every_status(spark, awkward_dir):
    statuses_df = (
        uploads.validate_uploads(read_uploads(spark, awkward_dir))
        .select("status")
        .distinct()
    )
    assert statuses_df.count() == 7


@pytest.mark.parametrize(
    ("query", "subject"),
    [(queries.orders_csv_read, "orders"), (queries.reviews_latin1_csv_read, "reviews")],
)
def test_parsed_records_match_reference(spark, data_dir, query, subject):
    expected = [
        record.values()
        for record in brute_force.read_uploaded_records(data_dir, subject)
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_streamed_event_files_match_reference(spark, data_dir, unpacked_dir):
    ingested_df = stream_event_files_ingest(spark, data_dir)
    typed_records = sorted(
        sql_records("typed_events", unpacked_dir), key=lambda row: row["src_pos"]
    )
    record_pairs = zip(
        brute_force.read_uploaded_records(data_dir, "events"),
        typed_records,
        strict=True,
    )
    expected = [
        [(raw | typed)[column] for column in ingested_df.columns]
        for raw, typed in record_pairs
    ]
    assert_same_rows(ingested_df, expected)


def test_parses_large_field_with_quotes_and_line_breaks(spark):
    instructions = 'a "b",\r\n' * 100_000
    content = samples.to_csv_bytes(
        ORDERS, [samples.order("o1", instructions=instructions)]
    )
    files_df = samples.create_dataframe(
        spark, "landing_files", [samples.upload("orders", content)]
    )
    assert (
        uploads.unpack_uploads(files_df, ORDERS).first()["instructions"] == instructions
    )


def test_validates_and_parses_upload_directory(spark, either_size, tmp_path):
    (tmp_path / "orders 1+%.csv").write_bytes(
        samples.to_csv_bytes(ORDERS, [samples.order("o1")])
    )
    (tmp_path / "orders_2.csv").write_bytes(b"")
    (tmp_path / "reviews_1.csv").write_bytes(
        samples.to_csv_bytes(REVIEWS, [samples.review("A", "é")])
    )
    (tmp_path / "todo.txt").write_bytes(b"call back")
    files_df = uploads.read_upload_folder(spark, str(tmp_path))
    assert_same_rows(
        uploads.validate_uploads(files_df),
        [
            (1, "orders", "ok", 1),
            (2, "orders", "empty", None),
            (3, "reviews", "ok", 1),
            (4, "todo", "unknown_subject", None),
        ],
    )
    reviews_df = uploads.select_uploaded_records(
        uploads.unpack_uploads(files_df, REVIEWS)
    )
    assert_same_rows(reviews_df, [(3, 1, "A", "5", "1300000000", "é")])


def test_uploads_with_same_name_get_distinct_file_ids(spark, tmp_path):
    for day in (1, 2):
        (tmp_path / f"day={day}").mkdir()
        content = samples.to_csv_bytes(ORDERS, [samples.order(f"o{day}")])
        (tmp_path / f"day={day}" / "orders.csv").write_bytes(content)
    parsed_df = uploads.unpack_uploads(
        uploads.read_upload_folder(spark, str(tmp_path)), ORDERS
    )
    assert_same_rows(parsed_df.select("file_id", "order_id"), [(1, "o1"), (2, "o2")])
