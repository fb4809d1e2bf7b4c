"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but
the last preserve the input columns, regardless of their names. Every stage accepts nulls, duplicate
rows and empty input, and handles them as described in its docstring.
"""

import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.llm import (
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    queries,
)
from starmart.llm.columns import pack, unpack
from starmart.llm.texts import word_count
from starmart.sources.filesystem import Folder
from starmart.sources.scratch import new_scratch_path, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality_rules.drop_rejected(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the classifier scores as low quality, and those with no words.

    The classifier is trained on the input's documents labelled good. The share of good documents
    is also estimated from the input, so nothing is dropped from a clean input. The same holds if
    no document is labelled good.
    """
    return quality_classifier.drop_low_quality(
        docs, queries.train_quality_model(docs, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate cluster, at 80% five-word shingle similarity."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so every source meets its target word count."""
    packed = pack(
        docs, doc_id=col("doc_id"), source=col("source"), size=word_count("text")
    )
    return unpack(mixing.repeat_copies(queries.plan_mix(packed, col("size"))), {})


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids per row, with hashes of the ids and decoded text. Nulls yield no tokens."""
    return queries.encode_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet.

    If ``output`` is set, checkpoints are kept there and a rerun resumes after the last completed
    stage. Use a new output directory when the documents or stages change. An output directory
    created from a different data directory is rejected.
    """
    output_dir = Folder(spark, output or new_scratch_path(spark, "pipeline"))
    docs = queries.read_documents(spark, sf_dir)
    source = Folder(spark, sf_dir).qualified().path
    for name, stage in STAGES:
        source = _run_stage_once(
            output_dir, name, source, partial(stage, spark, docs, sf_dir)
        )
        docs = spark.read.parquet((output_dir / source).path)
    return docs


def _run_stage_once(
    output_dir: Folder, name: str, source: str, compute: Callable[[], DataFrame]
) -> str:
    """Run a stage unless its manifest already exists, and return its output subdirectory.

    The manifest is written last, so an interrupted stage is never treated as complete. The stage's
    intermediate tables are removed as soon as its output is written.
    """
    manifest_file = f"{name}.json"
    if not (output_dir / manifest_file).exists():
        stage_dir = output_dir.new_child(name)
        with scratch_scope(output_dir.spark):
            compute().write.parquet(stage_dir.path)
        new_manifest = {"source": source, "result": stage_dir.path.rpartition("/")[2]}
        output_dir.create_text(manifest_file, json.dumps(new_manifest))
    manifest = json.loads(output_dir.read_text(manifest_file))
    if manifest["source"] != source:
        raise ValueError(
            f"{output_dir.path} holds {name} of {manifest['source']}, not of {source}"
        )
    return manifest["result"]
