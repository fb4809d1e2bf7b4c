"""Queries that validate and parse the files in a data directory's uploads table."""

from pyspark.sql import DataFrame, SparkSession

from starmart.model.layouts import ORDERS, REVIEWS
from starmart.sources.raw import read_uploads
from starmart.sources.uploads import (
    validate_uploads,
    unpack_uploads,
    select_uploaded_records,
)


def csv_file_intake_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file's encoding, quoting and headers against its subject's layout."""
    return validate_uploads(read_uploads(spark, data_dir))


def orders_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw records from all valid order files (UTF-8)."""
    return select_uploaded_records(
        unpack_uploads(read_uploads(spark, data_dir), ORDERS)
    )


def reviews_latin1_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the four ingested fields from all valid review files (Latin-1)."""
    return select_uploaded_records(
        unpack_uploads(read_uploads(spark, data_dir), REVIEWS)
    )
