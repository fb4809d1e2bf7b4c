"""Test Kneser-Ney character models against a reference implementation and on held-out data."""

import math
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit, when

from starmart.llm import language_id, queries
from tests.llm import corpus
from tests.oracle import assert_same_rows
from tests.samples import read_records


def extract_ngrams(text: str) -> list[str]:
    padded = [f"   {word} " for word in text.split()]
    return [
        word[start : start + 4] for word in padded for start in range(len(word) - 3)
    ]


def reference_cross_entropy(train_text: str, text: str) -> float:
    counts_by_order = [Counter(extract_ngrams(train_text))]
    for _ in range(3):
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))

    def estimate_prob(ngram: str) -> float:
        if not ngram:
            return 2**-16
        counts = counts_by_order[len(ngram) - 1]
        n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return estimate_prob(ngram[1:])
        backoff_mass = discount * len(context_counts) * estimate_prob(ngram[1:])
        return (max(counts[ngram] - discount, 0) + backoff_mass) / sum(context_counts)

    return fmean(-math.log2(estimate_prob(ngram)) for ngram in extract_ngrams(text))


def test_predicts_known_language_for_every_text_with_letters(
    spark, corpus_dir, records
):
    rows = queries.document_languages(spark, corpus_dir).collect()
    expected = [
        (
            doc_id,
            corpus.is_held_out(doc_id, 4, 2),
            any(map(str.isalpha, record["text"] or "")),
        )
        for record in records
        for doc_id in [record["doc_id"]]
    ]
    assert_same_rows([(*row[:2], row["lang_pred"] != "und") for row in rows], expected)
    assert {row["lang_pred"] for row in rows} <= {"und"} | {
        record["lang"] for record in records
    } - {None}
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_held_out_accuracy_is_high_and_rejection_rate_is_low(spark, large_dir):
    languages = {
        record["doc_id"]: record["lang"]
        for record in read_records(large_dir, "documents")
    }
    rows = queries.document_languages(spark, large_dir).filter("held_out").collect()
    assert fmean(row["lang_pred"] == languages[row["doc_id"]] for row in rows) > 0.99
    assert fmean(row["rejected"] for row in rows) < 3 * language_id.REJECTION_RATE


def test_cross_entropy_matches_reference_kneser_ney(spark):
    train_text = corpus.prose(1, 300)
    texts = [corpus.prose(2, 20), "xylophone ka"]
    labelled_df = corpus.documents(spark, [train_text]).withColumn("lang", lit("aa"))
    docs = corpus.documents(spark, [*texts, "XYLOPHONE,7ka!"])
    result_df = language_id.identify_language(
        docs, language_id.train_language_models(labelled_df)
    )
    expected = [
        reference_cross_entropy(train_text, text) for text in (*texts, texts[-1])
    ]
    assert [row["cross_entropy"] for row in result_df.collect()] == pytest.approx(
        expected
    )


def test_pruned_models_identify_known_and_reject_unknown_languages(spark):
    texts = [corpus.prose(n, 30)[:: 1 if n % 2 else -1] for n in range(1600)]
    language = when(col("doc_id") % 2 == 1, "a").otherwise("b")
    labelled_df = corpus.documents(spark, texts).withColumn("lang", language)
    models = language_id.train_language_models(labelled_df, max_grams=800)
    assert all(
        0 < len(model.discounted.hashes) <= 400 for model in models.models.values()
    )
    docs = corpus.documents(
        spark, [corpus.prose(-1), corpus.prose(-2)[::-1], "совсем другой язык"]
    )
    rows = language_id.identify_language(docs, models, rejection_rate=0.03).collect()
    assert [row["lang_pred"] for row in rows[:2]] == ["a", "b"]
    assert [row["rejected"] for row in rows] == [False, False, True]
    assert rows[2]["score"] < 0.6 < rows[0]["score"]
