"""Tests for sampled range sharding: completeness, balance, ordering and no Python UDFs."""

import re
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from starmart.llm import queries
from starmart.llm.sharding import assign_shards
from tests.llm.corpus import with_conflicting_columns
from tests.oracle import assert_same_rows
from tests.plans import get_explain_output


def assert_balanced(rows: list, num_shards: int, size_col: str) -> None:
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row["shard"]].append(row)
    assert set(rows_by_shard) <= set(range(num_shards))
    for shard_rows in rows_by_shard.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    target_size = sum(row[size_col] for row in rows) / num_shards
    tolerance = max([0.005 * target_size, *(row[size_col] / 2 for row in rows)]) + 1e-6
    bounds = accumulate(
        sum(row[size_col] for row in rows_by_shard[shard])
        for shard in range(num_shards)
    )
    assert all(
        abs(bound - target_size * i) <= tolerance for i, bound in enumerate(bounds, 1)
    )


def test_every_document_is_written_to_a_balanced_shard(
    spark, corpus_dir, records, tmp_path
):
    rows = queries.document_shards(spark, corpus_dir, str(tmp_path / "out")).collect()
    contents = [
        (record["doc_id"], (record["text"] or "").encode()) for record in records
    ]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in contents
    ]
    assert_same_rows([(*row[:4], row["grown_shard"]) for row in rows], expected)
    assert_balanced(rows, 24, "size")
    partition_dirs = {path.name for path in (tmp_path / "out").glob("shard=*")}
    assert partition_dirs == {f"shard={row['shard']}" for row in rows}


@pytest.mark.parametrize("tie_breaker", ["id", "name"])
def test_splits_hot_key_and_colocates_small_groups(spark, tie_breaker):
    name_expr = "IF(id % 3 = 0, NULL, concat('é\"', id % 2000)) AS name"
    input_df = with_conflicting_columns(
        spark.range(12_000).selectExpr("id", name_expr, "1 + id % 9 AS n")
    )
    sharded_df = assign_shards(input_df, 5, col("name"), col("n"), col(tie_breaker))
    rows = sharded_df.orderBy("shard", "slot").collect()
    assert_same_rows(sharded_df.drop("shard", "slot"), input_df.drop("shard", "slot"))
    assert_balanced(rows, 5, "n")
    names = [row["name"] or "" for row in rows]
    assert names == sorted(names)
    shard_assignments = {(row["name"], row["shard"]) for row in rows if row["name"]}
    assert len(shard_assignments) == 2000


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    input_df = spark.range(1000).selectExpr("id", "timestamp_micros(id) AS time")
    sharded_df = assign_shards(input_df, 4, col("time"), lit(1), col("id"))
    plan = get_explain_output(sharded_df)
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Arrow|Pandas|SinglePartition|Join", plan)
    assert_balanced(sharded_df.withColumn("n", lit(1)).collect(), 4, "n")
