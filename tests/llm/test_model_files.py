"""Test that models produce the same scores after being saved and loaded."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from starmart.llm import context_mixing, language_id, model_files, quality_classifier
from starmart.llm.model_files import load_model, save_model
from tests.llm import corpus


def train_on_prose(docs):
    return quality_classifier.train_classifier(docs.filter("length(text) > 100"), docs)


@pytest.mark.parametrize(
    ("train", "score"),
    [
        (train_on_prose, quality_classifier.score_quality),
        (language_id.train_language_models, language_id.identify_language),
        (context_mixing.train_context_mixer, context_mixing.score_texts),
    ],
    ids=["quality", "language", "context_mixer"],
)
def test_save_and_load_preserves_scores(spark, tmp_path, train, score):
    docs = corpus.documents(
        spark, [*corpus.EDGE_CASE_TEXTS, *map(corpus.prose, range(30))]
    ).coalesce(1)
    model = train(
        docs.withColumn("lang", when(col("doc_id") % 2 == 0, "array").otherwise("é"))
    )
    save_model(spark, model, str(tmp_path / "model"))
    loaded_model = load_model(spark, str(tmp_path / "model"))
    assert score(docs, loaded_model).collect() == score(docs, model).collect()


def test_rejects_overwrite_and_format_version_mismatch(spark, tmp_path, monkeypatch):
    save_model(spark, quality_classifier.QualityModel(np.ones(3), 0.25), str(tmp_path))
    with pytest.raises(FileExistsError):
        save_model(
            spark, quality_classifier.QualityModel(np.ones(3), 0.75), str(tmp_path)
        )
    assert load_model(spark, str(tmp_path)).prior == 0.25
    monkeypatch.setattr(model_files, "FORMAT", model_files.FORMAT + 1)
    with pytest.raises(ValueError, match="train it again"):
        load_model(spark, str(tmp_path))
