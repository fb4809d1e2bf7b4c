"""Tests for the size of Arrow batches sent to Python workers."""

import pyarrow as pa

from starmart.llm import workers


def test_long_texts_are_batched_by_byte_size(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    workers.prepare_workers(spark)
    texts_df = spark.range(0, 200, 1, 1).selectExpr("repeat('x', 100000) AS text")
    batch_stats = texts_df.mapInArrow(
        measure_batches, "rows long, bytes long"
    ).collect()
    assert sum(stats["rows"] for stats in batch_stats) == 200
    assert max(stats["bytes"] for stats in batch_stats) < 1.1 * workers.BATCH_BYTES


def test_session_batch_size_is_not_overridden(spark, configure):
    configure({workers.BATCH_BYTES_SETTING: "32m"})
    workers.prepare_workers(spark)
    assert spark.conf.get(workers.BATCH_BYTES_SETTING) == "32m"
