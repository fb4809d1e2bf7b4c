"""Test sentiment scoring with a lexicon and with a user-supplied analyser."""

import pytest

from starmart.operators import sentiment
from starmart.operators.frames import create_local_df
from starmart.plans import queries
from tests import samples
from tests.oracle import assert_same_rows
from tests.plans import get_explain_output

EXPECTED_SCORES = {
    "Good café": 0.75,
    "not good": -0.375,
    "Never... BAD, and good": 0.5625,
    "good good bad": 0.25,
    "not very good": 0.75,
    "knot good": 0.75,
    "a box": 0.0,
    "filler " * 20_000 + "bad": -0.75,
    "": 0.0,
    None: 0.0,
}


@pytest.mark.parametrize(
    "filler_words", [0, sentiment.MAX_INLINE_WORDS], ids=["inline", "joined"]
)
def test_lexicon_scores(spark, filler_words):
    filler_entries = [
        {"word": "q" * length, "polarity": 1.0} for length in range(1, filler_words + 1)
    ]
    lexicon_df = samples.create_dataframe(
        spark, "sentiment_lexicon", samples.LEXICON + filler_entries
    )
    texts_df = create_local_df(
        spark, [[text] for text in EXPECTED_SCORES] * 2, "text string"
    )
    assert_same_rows(
        sentiment.make_lexicon_scorer(lexicon_df)(texts_df, "text"),
        list(EXPECTED_SCORES.items()) * 2,
    )


def test_analyser_scorer_defaults_failures_to_zero_and_clamps_scores(spark):
    stub_scores = {
        "fine": 0.5,
        "wild": 7,
        "nan": float("nan"),
        "none": None,
        "word": "much",
    }
    texts_df = create_local_df(
        spark, [[text] for text in (*stub_scores, "unknown", None)], "text string"
    )
    scored_df = sentiment.make_analyser_scorer(lambda: lambda text: stub_scores[text])(
        texts_df, "text"
    )
    expected = dict.fromkeys([*stub_scores, "unknown", None], 0.0) | {
        "fine": 0.5,
        "wild": 1.0,
    }
    assert dict(scored_df.collect()) == expected


def test_default_scorer_avoids_python_udfs_and_correlates_with_rating(spark, small_dir):
    scored_df = queries.review_sentiment_external_scorer(spark, small_dir)
    assert "Python" not in get_explain_output(scored_df)
    means = dict(scored_df.groupBy("score").avg("sentiment_score").collect())
    assert means[1] < means[2] < 0 < means[4] < means[5]
