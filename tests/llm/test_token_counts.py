"""Tests for token counts against the tokenizer libraries, and for the token count cache."""

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import trim

from starmart.llm import queries
from starmart.llm.token_counts import TokenCounter, count_tokens
from starmart.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter.from_file(tokenizer_path(queries.COUNTING_TOKENIZER))


def test_counts_match_sentencepiece(spark, corpus_dir, records):
    model = sentencepiece.SentencePieceProcessor(
        str(tokenizer_path(queries.COUNTING_TOKENIZER))
    )
    expected = []
    for record in records:
        text = record["text"] or ""
        n_tokens = len(model.encode(text))
        expected.append(
            (record["doc_id"], len(text.encode()), n_tokens, n_tokens > 4096)
        )
    assert_same_rows(queries.cached_token_counts(spark, corpus_dir), expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, either_size, counter, tmp_path
):
    def run(texts: list) -> tuple[list[bool], int]:
        rows = sorted(
            count_tokens(documents(spark, texts), counter, str(tmp_path)).collect()
        )
        assert [row["n_tokens"] for row in rows] == [
            len((text or "").split()) for text in texts
        ]
        return [row["cached"] for row in rows], spark.read.parquet(
            str(tmp_path)
        ).count()

    assert run(["a b"] * 6 + [None, ""]) == ([False] * 8, 2)
    assert run(["a b", "c", "c", ""]) == ([True, False, False, True], 3)
    assert run(["c", None]) == ([True, True], 3)


def test_cache_is_isolated_per_tokenizer(spark, counter, tmp_path):
    path = tokenizer_path("word_bpe_49k.json")
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    count_tokens(docs_df, counter, str(tmp_path))
    tokenizer = tokenizers.Tokenizer.from_file(str(path))
    expected = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False).ids), False)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_same_rows(
        count_tokens(docs_df, TokenCounter.from_file(path), str(tmp_path)), expected
    )


def test_duplicate_cache_entries_do_not_duplicate_rows(spark, counter, tmp_path):
    count_tokens(documents(spark, ["a b"]), counter, str(tmp_path))
    (cache_dir,) = tmp_path.iterdir()
    spark.read.parquet(str(cache_dir)).write.mode("append").parquet(str(cache_dir))
    padded_df = documents(spark, [" a b ", "a b"])
    counts_df = count_tokens(padded_df, counter, str(tmp_path), normalise=trim)
    assert_same_rows(counts_df, [(0, 2, True), (1, 2, True)])
