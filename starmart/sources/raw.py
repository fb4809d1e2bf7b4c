"""Readers for raw tables, which store source records in Parquet with all fields as strings."""

from pyspark.sql import DataFrame, SparkSession

from starmart.model.layouts import SourceLayout

UPLOADS_TABLE = "landing_files"
UPLOADS_SCHEMA = "file_id bigint, export_date date, subject string, file_name string, file_bytes binary"
LEXICON_TABLE = "sentiment_lexicon"
LEXICON_SCHEMA = "word string, polarity double"


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the table's path in ``data_dir``, which may be a Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, layout: SourceLayout) -> DataFrame:
    """Read a source's raw table with its declared schema."""
    return spark.read.schema(layout.raw_schema).parquet(
        get_table_path(data_dir, layout.raw_table)
    )


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploads table, which stores one complete file per row."""
    return spark.read.schema(UPLOADS_SCHEMA).parquet(
        get_table_path(data_dir, UPLOADS_TABLE)
    )


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sentiment lexicon: one row per lowercase word, with a polarity from -1 to 1."""
    return spark.read.schema(LEXICON_SCHEMA).parquet(
        get_table_path(data_dir, LEXICON_TABLE)
    )
