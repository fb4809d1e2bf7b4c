"""Test the unigram baseline against SQL, and context mixing as a probability model."""

import math
from pathlib import Path
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.llm import context_mixing, queries, unigrams
from starmart.llm.context_mixing import ContextMixer
from tests.llm import corpus
from tests.oracle import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def model(spark, small_dir) -> ContextMixer:
    train_df = queries.read_documents(spark, small_dir).filter("doc_id % 5 > 0")
    return context_mixing.train_context_mixer(train_df)


@pytest.fixture(scope="module")
def unseen(spark, small_dir):
    return queries.read_documents(spark, small_dir).filter("doc_id % 5 = 0")


def bits_per_byte(docs, model: ContextMixer) -> float:
    return fmean(
        row["bits_per_byte"]
        for row in context_mixing.score_texts(docs, model).collect()
    )


def test_baseline_scores_match_sql(spark, corpus_dir, records, tmp_path):
    held_out_ids = [
        record["doc_id"]
        for record in records
        if corpus.is_held_out(record["doc_id"], 5, 1)
    ]
    id_table = pa.table({"doc_id": pa.array(held_out_ids, pa.int64())})
    pq.write_table(id_table, tmp_path / "held_out_ids.parquet")
    (tmp_path / "documents.parquet").symlink_to(Path(corpus_dir, "documents.parquet"))
    scores_df = queries.language_model_scores(spark, corpus_dir)
    assert_matches_sql(
        scores_df.drop("score", "bits_per_byte"), "unigram_scores", str(tmp_path)
    )
    assert all(-math.inf < row["score"] < 0 for row in scores_df.collect())


def test_join_and_broadcast_unigram_scores_match(spark, as_if_huge):
    docs = corpus.documents(
        spark, [*corpus.EDGE_CASE_TEXTS, *map(corpus.prose, range(6))]
    )
    counts = unigrams.count_unigrams(docs.filter("doc_id % 2 = 0"))
    expected = unigrams.score_unigrams(docs, counts).collect()
    for head_tokens in (0, 20):
        assert_same_rows(
            unigrams.score_unigrams(docs, counts, head_tokens=head_tokens), expected
        )


@pytest.mark.parametrize("context", [b" the ", b"ation", b"\xff\x00qzx"])
def test_next_byte_probabilities_sum_to_one(model, context):
    costs = model.costs(int.from_bytes(context, "big") * 256 + np.arange(256))
    assert np.exp2(-costs / 2**16).sum() == pytest.approx(1, abs=1e-3)


def test_online_learning_improves_compression_of_unseen_text(model, unseen):
    untrained_model = ContextMixer(model.counts, context_mixing.initial_weights())
    assert bits_per_byte(unseen, model) < min(
        2.4, 0.98 * bits_per_byte(unseen, untrained_model)
    )


def test_reversed_text_has_much_higher_bits_per_byte(model, unseen):
    reversed_df = unseen.selectExpr("reverse(text) AS text")
    assert bits_per_byte(reversed_df, model) > 2 * bits_per_byte(unseen, model)


def test_score_covers_full_normalized_text_of_each_row(spark, model):
    repeats = [2, 3, 400_000]
    texts = ["the end " * count for count in repeats] + ["\tTHE  End\nthe end"]
    scored_df = context_mixing.score_texts(
        corpus.documents(spark, texts).coalesce(1), model
    )
    score_2x, score_3x, score_long, score_variant = (
        row["score"] for row in scored_df.collect()
    )
    assert score_variant == score_2x
    assert score_long == pytest.approx(
        score_2x + (repeats[-1] - 2) * (score_3x - score_2x), rel=1e-9
    )


def test_untrained_model_costs_eight_bits_per_byte(spark):
    docs = corpus.documents(spark, ["anything", None])
    untrained_model = context_mixing.train_context_mixer(docs.limit(0), table_slots=101)
    assert bits_per_byte(docs, untrained_model) == pytest.approx(8, abs=1e-3)
