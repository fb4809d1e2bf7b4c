"""Read raw tables as streams and apply each micro-batch to a store exactly once.

Records can arrive weeks late and must not be dropped, so these jobs don't use watermarks. Unbounded
state is kept in date-partitioned tables instead of Spark's state store, and each batch reads only
the partitions it affects.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.streaming import StreamingQuery

from starmart.model.layouts import SourceLayout
from starmart.sources.raw import UPLOADS_SCHEMA, UPLOADS_TABLE, get_table_path
from starmart.sources.store import Draft, TableStore
from starmart.sources.uploads import file_name, resolve_file_subject

MAX_BATCH_BYTES = 64 * 1024**3

# By default, Spark ignores files last modified more than a week before the newest file.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_raw(
    spark: SparkSession,
    data_dir: str,
    layout: SourceLayout,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a raw table's Parquet files as a stream."""
    return _stream_table(
        spark, data_dir, layout.raw_table, layout.raw_schema, max_batch_bytes
    )


def stream_uploads(
    spark: SparkSession, data_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read the uploads table as a stream."""
    return _stream_table(
        spark, data_dir, UPLOADS_TABLE, UPLOADS_SCHEMA, max_batch_bytes
    )


def stream_upload_folder(
    spark: SparkSession, folder: str, subject: str | None = None
) -> DataFrame:
    """Stream files arriving in a folder as uploads. ``file_id`` is a hash of the path."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files = reader.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, **_NO_FILE_AGE_LIMIT_OPTIONS
    ).load(folder)
    return files.select(
        xxhash64("path").alias("file_id"),
        file_name().alias("file_name"),
        col("content").alias("file_bytes"),
    ).withColumn("subject", resolve_file_subject(subject))


def start(
    name: str,
    stream: DataFrame,
    store: TableStore,
    apply_batch: Callable[[Draft, DataFrame], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that commits one release per micro-batch and checkpoints under ``store``.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If omitted, the query processes all
    available data and stops. The batch ID is committed with the data, so a batch replayed after a
    restart is detected and leaves the store unchanged.
    """
    last_batch_key = f"last_batch_of_{name}"
    checkpoint = store.root / "_checkpoints" / name
    if last_batch_key in store.current().notes and not checkpoint.names():
        raise RuntimeError(
            f"{checkpoint.path} is gone. Starting over would count rows twice."
        )

    def apply_batch_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.current().notes.get(last_batch_key, -1):
            # A replayed batch must still be evaluated for Spark's state store to advance.
            batch.write.format("noop").mode("append").save()
            return
        with store.change() as draft:
            apply_batch(draft, batch)
            draft.notes[last_batch_key] = batch_id

    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(apply_batch_once)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def _stream_table(
    spark: SparkSession, data_dir: str, table: str, schema: str, max_batch_bytes: int
) -> DataFrame:
    # A plain path must be a directory, whereas a glob also matches single-file tables.
    glob = get_table_path(data_dir, "{" + table + "}")
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, **_NO_FILE_AGE_LIMIT_OPTIONS
    )
    return reader.schema(schema).parquet(glob)
