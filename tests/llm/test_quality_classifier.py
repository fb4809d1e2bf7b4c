"""Test the positive-unlabelled (PU) quality classifier on held-out labels."""

import numpy as np
import pytest

from starmart.llm import quality_classifier, queries
from tests.llm import corpus
from tests.oracle import assert_same_rows
from tests.samples import read_records


def test_every_row_gets_a_probability(spark, corpus_dir, records):
    rows = queries.quality_scores(spark, corpus_dir).collect()
    expected = [
        (record["doc_id"], corpus.is_held_out(record["doc_id"], 5, 0))
        for record in records
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in rows
    )


@pytest.mark.parametrize("folder", ["small_dir", "large_dir"])
def test_held_out_recall_is_high_for_both_classes(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    labels = {
        record["doc_id"]: record["quality"]
        for record in read_records(data_dir, "labels")
    }
    rows = queries.quality_scores(spark, data_dir).filter("held_out").collect()
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        correct = [
            row["predicted"] == label
            for row in rows
            if labels.get(row["doc_id"]) == label
        ]
        assert np.mean(correct) >= min_recall


def test_negative_and_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    docs = [
        (record["doc_id"], record["text"])
        for record in read_records(small_dir, "documents")
    ]
    positive_ids = {
        record["doc_id"]
        for record in read_records(small_dir, "labels")
        if record["quality"]
    }
    labels = [
        (doc_id, 1)
        for doc_id, _ in docs
        if (doc_id in positive_ids) != corpus.is_held_out(doc_id, 5, 0)
    ]
    relabelled_dir = corpus.write_corpus(tmp_path, documents=docs, labels=labels)
    assert_same_rows(
        *(
            queries.quality_scores(spark, data_dir)
            for data_dir in (relabelled_dir, small_dir)
        )
    )


@pytest.mark.parametrize("prior", [0.2, 0.85, 1.0])
def test_recovers_class_prior(prior):
    rng = np.random.default_rng(3)
    unlabelled = rng.normal(5 * (rng.random(20_000) < prior))
    estimate = quality_classifier.estimate_prior(rng.normal(5, size=20_000), unlabelled)
    assert estimate == pytest.approx(prior, abs=0.02)


def test_negative_class_risk_stays_non_negative():
    # With more features than rows, the unbiased risk alone has no lower bound.
    rng = np.random.default_rng(4)
    positives, unlabelled = (
        np.c_[rng.normal(size=(40, 200)), np.ones(40)] for _ in range(2)
    )
    weights = quality_classifier.fit_non_negative_risk(positives, unlabelled, 0.7)
    losses = [
        np.logaddexp(0, features @ weights).mean()
        for features in (unlabelled, positives)
    ]
    assert losses[0] - 0.7 * losses[1] > -0.05


@pytest.mark.parametrize("trusted", [0, 1, 30])
def test_drops_only_null_and_blank_texts_from_clean_corpus(spark, trusted):
    texts = [*map(corpus.prose, range(80)), None, " "]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, texts))
    model = quality_classifier.train_classifier(
        docs.filter(f"doc_id < {trusted}"), docs
    )
    assert_same_rows(
        quality_classifier.drop_low_quality(docs, model), docs.filter("doc_id < 80")
    )
