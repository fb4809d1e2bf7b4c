"""Tests for the quality rule cascade: exact measures, rule ordering and short-circuiting."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm import measures, quality_rules, queries
from starmart.llm.quality_rules import DEFAULT_RULES, Rule
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.oracle import assert_matches_sql, assert_same_rows

# Synthetic low-quality texts, each keyed by the only rule it violates.
LOW_QUALITY_TEXTS = {
    "too_short": prose(1, 49),
    "repetitive": " ".join([prose(2, 40)] * 2),
    "symbol_heavy": prose(3).replace(" ", "# "),
    "odd_word_length": prose(4).replace(" ", "x" * 12 + " "),
    "repeated_lines": prose(5) + "\nshare" * 8,
    "few_letters": prose(6).replace(" ", "12345678 "),
    "shouting": prose(7).upper(),
}


def test_measures_match_reference_sql(spark, corpus_dir):
    verdicts_df = queries.quality_rule_verdicts(spark, corpus_dir)
    assert_matches_sql(verdicts_df.drop("kept"), "repetition_measures", corpus_dir)
    assert verdicts_df.filter("base_failed AND kept").isEmpty()


def test_rules_reject_low_quality_texts_in_any_order(spark):
    docs_df = documents(spark, [*LOW_QUALITY_TEXTS.values(), prose(8, 50)])
    expected = [
        *((text, False, name) for name, text in LOW_QUALITY_TEXTS.items()),
        (prose(8, 50), True, None),
    ]
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        assert_same_rows(
            quality_rules.run_cascade(docs_df, rules).drop("doc_id"), expected
        )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def slow_word_count(texts):
        np.sort(np.random.default_rng(0).random(3_000_000))
        return measures.n_words(texts)

    rules = [
        Rule("idle", (measures.n_words,), lambda n_words: n_words < 0),
        Rule("slow", (slow_word_count,), lambda n_words: n_words < 30),
        Rule("quick", (measures.n_words,), lambda n_words: n_words < 20),
    ]
    docs_df = documents(spark, [prose(n, n) for n in range(40)])
    profiles = quality_rules.profile_rules(docs_df, rules)
    ranking = [
        (profile.rule.name, profile.rejected, profile.texts) for profile in profiles
    ]
    assert ranking == [("quick", 20, 40), ("slow", 30, 40), ("idle", 0, 40)]


def test_cascade_short_circuits_on_rejected_texts(spark):
    def assert_long_texts(texts):
        assert pc.min(pc.binary_length(texts)).as_py() > 50
        return np.zeros(len(texts))

    rules = [
        quality_rules.TOO_SHORT,
        Rule("later", (assert_long_texts,), lambda value: value > 0),
    ]
    verdicts_df = quality_rules.run_cascade(
        documents(spark, ["a", prose(1), None]).coalesce(1), rules
    )
    assert [row["kept"] for row in verdicts_df.collect()] == [False, True, False]


def test_filtering_preserves_input_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, [prose(1), "short"]))
    assert_same_rows(quality_rules.drop_rejected(docs_df), docs_df.filter("doc_id = 0"))


def test_repeat_counts_are_exact_when_ngram_codes_exceed_64_bits():
    distinct_words = " ".join(map(str, range(2_200_000)))
    assert list(
        measures.n_repeat_words(pa.array([f"{distinct_words} 7 8 9", "7 8 9"]))
    ) == [6, 0]
