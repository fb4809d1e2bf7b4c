"""Test the pipeline end to end, with each stage reading the previous stage's output."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm import queries
from starmart.llm.tokenizer_files import tokenizer_path
from starmart.sources.filesystem import Folder
from starmart.sources.scratch import materialize
from tests.llm import corpus
from tests.llm.corpus import mutate_text, prose
from tests.oracle import assert_same_rows


def test_each_stage_filters_expected_documents(spark, tmp_path):
    clean = [prose(n, 100 + n % 40) for n in range(150)]
    invalid = ["too short", None, prose(1).upper()]
    # Synthetic spam that passes all rule-based filters.
    spam = [prose(200 + n).replace(" ", "!!! ") for n in range(50)]
    copies = [clean[0], mutate_text(clean[1], 1, 0)]
    texts = clean + invalid + spam + copies
    data_dir = corpus.write_corpus(
        tmp_path,
        documents=[(n, text, "aa", "ab"[n % 2]) for n, text in enumerate(texts)],
        labels=[(n, 1) for n in range(100)],
    )

    docs, ids_by_stage = queries.read_documents(spark, data_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(sorted(row["doc_id"] for row in docs.collect()))
    assert ids_by_stage[0] == [*range(150), *range(153, 205)]
    assert ids_by_stage[1] == [*range(150), 203, 204]
    assert ids_by_stage[2] == [*range(150)]

    sizes, copies = [len(text.split()) for text in clean], Counter(ids_by_stage[3])
    assert all(copies[n] == 2 for n in range(0, 150, 2))
    assert sum(sizes[n] for n in ids_by_stage[3]) == pytest.approx(
        1.5 * sum(sizes), abs=60
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_path(queries.ENCODING_TOKENIZER)))
    encoded = corpus_pipeline.encode_tokens(spark, docs, data_dir).collect()
    assert sorted(row["doc_id"] for row in encoded) == ids_by_stage[3]
    assert all(tokenizer.decode(row["ids"]) == texts[row["doc_id"]] for row in encoded)


def test_pipeline_handles_edge_case_rows(spark, odd_corpus):
    copies = Counter(
        row["doc_id"] for row in corpus_pipeline.run(spark, odd_corpus).collect()
    )
    assert set(copies) == {*range(15, 27), 29, 3, None}
    assert max(copies.values()) == 2


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_stages_preserve_conflicting_columns_and_very_long_text(spark, tmp_path):
    texts = [*(prose(n) for n in range(8)), prose(8, 60_000)]
    data_dir = corpus.write_corpus(
        tmp_path, documents=[(n, text, None, None) for n, text in enumerate(texts * 2)]
    )
    input_df = docs = corpus.with_conflicting_columns(
        queries.read_documents(spark, data_dir)
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
    assert set(docs.collect()) == set(
        input_df.filter(f"doc_id < {len(texts)}").collect()
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_path(queries.ENCODING_TOKENIZER)))
    for row in corpus_pipeline.encode_tokens(spark, docs, data_dir).collect():
        assert row["ids"] == tokenizer.encode(texts[row["doc_id"]]).ids


def test_failed_run_resumes_after_last_completed_stage(
    spark, odd_corpus, tmp_path, monkeypatch
):
    started_stages = []
    output_dir = str(tmp_path / "results")

    def make_filter_stage(name: str, condition: str):
        return name, lambda spark, docs, data_dir: started_stages.append(
            name
        ) or docs.filter(condition)

    low_id_stage = make_filter_stage("low", "doc_id < 20")
    failing_stage = make_filter_stage("even", "raise_error('stop') IS NULL")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [low_id_stage, failing_stage])
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run(spark, odd_corpus, output_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [low_id_stage, make_filter_stage("even", "doc_id % 2 = 0")],
    )
    expected_df = queries.read_documents(spark, odd_corpus).filter(
        "doc_id < 20 AND doc_id % 2 = 0"
    )
    for _ in range(2):
        assert_same_rows(
            corpus_pipeline.run(spark, odd_corpus, output_dir), expected_df
        )
    assert started_stages == ["low", "even", "even"]


def test_rejects_existing_output_from_different_corpus(
    spark, odd_corpus, empty_corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, data_dir: docs)]
    )
    corpus_pipeline.run(spark, odd_corpus, str(tmp_path))
    with pytest.raises(ValueError, match="holds copy of"):
        corpus_pipeline.run(spark, empty_corpus, str(tmp_path))


def test_deletes_intermediate_tables_after_stage_is_written(
    spark, odd_corpus, monkeypatch
):
    scratch_files = []

    def materialize_docs(spark, docs, data_dir):
        materialized_df = materialize(docs)
        scratch_files.extend(materialized_df.inputFiles())
        return materialized_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", materialize_docs)])
    result_df = corpus_pipeline.run(spark, odd_corpus)
    assert scratch_files and not any(
        Folder(spark, file).exists() for file in scratch_files
    )
    assert_same_rows(result_df, queries.read_documents(spark, odd_corpus))
