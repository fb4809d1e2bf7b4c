"""Builders for small raw test datasets. All names, IDs and texts are synthetic."""

import csv
import io
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmart.model.layouts import ORDER_UPDATES, SUBJECT_LAYOUTS, SURVEY, SourceLayout
from starmart.sources.raw import (
    LEXICON_SCHEMA,
    LEXICON_TABLE,
    UPLOADS_SCHEMA,
    UPLOADS_TABLE,
)

LEXICON = [{"word": "good", "polarity": 0.75}, {"word": "bad", "polarity": -0.75}]

SCHEMAS = {
    layout.raw_table: layout.raw_schema for layout in (*SUBJECT_LAYOUTS, ORDER_UPDATES)
}
SCHEMAS |= {UPLOADS_TABLE: UPLOADS_SCHEMA, LEXICON_TABLE: LEXICON_SCHEMA}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
}


def order(order_id: str | None, **overrides) -> dict:
    defaults = {
        "order_id": order_id,
        "restaurant_id": "r1",
        "customer_id": "a",
        "order_placed_at": "11:38 PM, September 10 2024",
    }
    return defaults | overrides


def event(user_id: str | None, time: str = "2024-07-07 18:00:26", **overrides) -> dict:
    return {
        "user_id": user_id,
        "session_id": "1",
        "event_ts": time,
        "event_type": "click",
    } | overrides


def review(user_id: str | None, summary: str | None = "good", **overrides) -> dict:
    defaults = {
        "user_id": user_id,
        "score": "5",
        "review_time": "1300000000",
        "summary": summary,
    }
    return defaults | overrides


def response(**overrides) -> dict:
    return {field.name: "3" for field in SURVEY.fields if field.required} | overrides


def upload(subject: str, content: bytes) -> dict:
    return {"subject": subject, "file_name": f"{subject}.csv", "file_bytes": content}


def build_arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    """Build a raw table with default positions and export dates. Other missing fields are null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    records_with_defaults = [
        {schema.names[0]: 10 * row_number, "export_date": date(2024, 1, 1)} | record
        for row_number, record in enumerate(records, start=1)
    ]
    return pa.Table.from_pylist(records_with_defaults, schema)


def create_dataframe(
    spark: SparkSession, table: SourceLayout | str, records: list[dict]
) -> DataFrame:
    table_name = table if isinstance(table, str) else table.raw_table
    return spark.createDataFrame(
        build_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the raw tables as Parquet. Omitted tables are empty, except for the default lexicon."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        records = tables.get(name, LEXICON if name == LEXICON_TABLE else [])
        pq.write_table(build_arrow_table(name, records), folder / f"{name}.parquet")
    return str(folder)


def read_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def copy_exports_between(
    data_dir: str, folder: Path, start_date: date = date.min, end_date: date = date.max
) -> str:
    """Copy the lexicon and the subject records exported in [start_date, end_date) to `folder`."""
    tables = {
        name: [
            row
            for row in read_records(data_dir, name)
            if start_date <= row["export_date"] < end_date
        ]
        for name in (layout.raw_table for layout in SUBJECT_LAYOUTS)
    }
    return write_tables(
        folder, sentiment_lexicon=read_records(data_dir, LEXICON_TABLE), **tables
    )


def to_csv_bytes(layout: SourceLayout, records: list[dict], **dialect) -> bytes:
    """Serialize records to CSV using the layout's headers and encoding."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n"} | dialect)
    writer.writerow(layout.headers)
    writer.writerows(
        [record.get(field.name) for field in layout.fields] for record in records
    )
    return buffer.getvalue().encode(layout.encoding)
