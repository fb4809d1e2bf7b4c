"""Parse and validate many small CSV uploads, stored one per row and each with its own header.

Spark's CSV reader can't parse a binary column, and it silently repairs the invalid encodings and
unclosed quotes for which an upload must be rejected. Files are tokenized with two regular
expressions instead, inside the JVM and without a shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_remove,
    coalesce,
    col,
    decode,
    exists,
    get,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    substring_index,
    transform,
    try_validate_utf8,
    url_decode,
    when,
)

from starmart.functions.csv_syntax import (
    header_columns,
    split_fields,
    split_records,
    unquoted,
)
from starmart.functions.text import null_if_missing
from starmart.model.layouts import SUBJECT_LAYOUTS, SourceLayout
from starmart.operators.frames import prevent_filter_pushdown
from starmart.operators.ordering import with_row_number
from starmart.operators.skew import lookup

STATUS_OK = "ok"


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Return each file's ``status`` (``ok`` or its first validation error) and record count."""
    record_count = when(col("status") == STATUS_OK, size("rows") - 1).cast("bigint")
    return _parse_uploads(uploads).select(
        "file_id", "subject", "status", record_count.alias("records")
    )


def unpack_uploads(uploads: DataFrame, layout: SourceLayout) -> DataFrame:
    """Explode a subject's valid files into records, mapping columns by each file's header.

    A file with no valid records produces one row with a null ``record_no``, so a single pass
    feeds both ``select_uploaded_records`` and ``select_uploaded_files``.
    """
    records = when(col("status") == STATUS_OK, F.slice("rows", 2, size("rows")))
    values = transform(
        "places", lambda index: null_if_missing(unquoted(get("record", index)))
    )
    file_columns = ["file_id", "file_name", "status"]
    return (
        _parse_uploads(uploads.filter(col("subject") == layout.subject))
        .withColumn("places", header_columns("header", layout.headers))
        .select(
            *file_columns, "places", posexplode_outer(records).alias("index", "record")
        )
        .withColumn("values", values)
        .select(
            *file_columns,
            (col("index") + 1).cast("bigint").alias("record_no"),
            *(
                get("values", i).alias(field.name)
                for i, field in enumerate(layout.fields)
            ),
        )
    )


def select_uploaded_records(unpacked: DataFrame) -> DataFrame:
    """Select ``file_id``, ``record_no`` and the raw fields of each record."""
    return unpacked.filter(col("record_no").isNotNull()).drop("file_name", "status")


def select_uploaded_files(unpacked: DataFrame) -> DataFrame:
    """Select ``file_id``, ``file_name`` and ``status``, with one row per file."""
    is_first_row = coalesce("record_no", lit(1)) == 1
    return unpacked.filter(is_first_row).select("file_id", "file_name", "status")


def with_source_position(records: DataFrame) -> DataFrame:
    """Replace ``file_id`` and ``record_no`` with a ``src_pos`` that preserves their sort order."""
    position = col("file_id").cast("decimal(20,0)") * 2**31 + col("record_no")
    return records.withColumn("src_pos", position).drop("file_id", "record_no")


def read_upload_folder(
    spark: SparkSession, folder: str, subject: str | None = None
) -> DataFrame:
    """Read a folder's files as uploads, assigning ``file_id`` in order of name and then path.

    If ``subject`` is omitted, it is inferred from the name prefix, as in ``orders_2024-03.csv``.
    """
    files = spark.read.format("binaryFile").load(folder)
    # Spark lists zero-byte files but doesn't scan them, and they must still be reported.
    paths = _list_file_paths(files).withColumn("file_name", file_name())
    listing = with_row_number(paths, ["file_name", "path"], "file_id")
    contents = files.select(_strip_scheme("path"), "content").toDF("path", "file_bytes")
    empty_files = listing.join(contents, "path", "left_anti").withColumn(
        "file_bytes", lit(b"")
    )
    uploads = lookup(contents, listing, ["path"]).unionByName(empty_files).drop("path")
    return uploads.withColumn("subject", resolve_file_subject(subject))


def file_name() -> Column:
    """Extract the file name from the ``path`` column of Spark's ``binaryFile`` source."""
    return substring_index("path", "/", -1)


def resolve_file_subject(subject: str | None) -> Column:
    """Return ``subject`` if given, otherwise the alphabetic prefix of ``file_name``."""
    return lit(subject) if subject else regexp_extract("file_name", "^[A-Za-z]*", 0)


def _list_file_paths(files: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file, keeping Spark's file listing inside the JVM."""
    spark = files.sparkSession
    jvm = files.sparkSession._jvm
    urls = spark._jsparkSession.createDataset(
        jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            files._jdf.inputFiles()
        ),
        jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    path = url_decode(replace(_strip_scheme("value"), lit("+"), lit("%2B")))
    return DataFrame(urls.toDF(), spark).select(path.alias("path"))


def _strip_scheme(url_col: str) -> Column:
    return regexp_replace(url_col, "^[^/]*(//[^/]*)?", "")


def _parse_uploads(uploads: DataFrame) -> DataFrame:
    """Add ``rows`` (all records, as arrays of still-quoted fields), ``header`` and ``status``."""
    subject = col("subject")
    content = col("file_bytes")
    text = _match_subject(
        {
            layout.subject: _decode_content(content, layout.encoding)
            for layout in SUBJECT_LAYOUTS
        }
    )
    required_headers = _match_subject(
        {layout.subject: lit(layout.headers) for layout in SUBJECT_LAYOUTS}
    )
    rows = transform(array_remove("lines", ""), split_fields)
    status = (
        when(
            ~subject.isin(*(layout.subject for layout in SUBJECT_LAYOUTS)),
            "unknown_subject",
        )
        .when(isnull("lines"), "bad_encoding")
        .when(~array_contains("lines", ""), "open_quote")
        .when(size("rows") == 0, "empty")
        .when(size(array_except(required_headers, "header")) > 0, "missing_header")
        .when(exists("rows", lambda row: size(row) > size("header")), "long_record")
        .otherwise(STATUS_OK)
    )
    parsed = (
        uploads.withColumn("lines", split_records(text))
        .withColumn("rows", rows)
        .withColumn("header", transform(get("rows", 0), unquoted))
        .withColumn("status", status)
    )
    return prevent_filter_pushdown(parsed, "status")


def _match_subject(by_subject: dict[str, Column]) -> Column:
    return coalesce(
        *(when(col("subject") == name, value) for name, value in by_subject.items())
    )


def _decode_content(content: Column, encoding: str) -> Column:
    """Decode bytes to text without a byte order mark, or null if invalid for the encoding."""
    if encoding != "UTF-8":
        return decode(content, encoding)
    return regexp_replace(try_validate_utf8(content.cast("string")), "^\ufeff", "")
