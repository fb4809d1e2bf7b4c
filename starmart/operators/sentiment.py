"""Sentiment scoring of text, from -1 (negative) to 1 (positive)."""

import json
import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    from_json,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from starmart.functions.text import words
from starmart.operators.skew import lookup
from starmart.sources.scratch import materialize

# A word that follows a negation has its polarity inverted and halved.
NEGATIONS = ("not", "no", "never")
NEGATION_FACTOR = -0.5

# Lookups in a Spark map literal are linear scans, so beyond this size a join is faster.
MAX_INLINE_WORDS = 500

SCORE_COLUMN = "sentiment_score"

# Default lexicon of common positive and negative English words, grouped by polarity.
_DEFAULT_WORDS_BY_POLARITY = {
    1.0: "amazing best brilliant delicious excellent fantastic perfect superb wonderful",
    0.5: "enjoyable fresh good great love lovely nice pleasant tasty terrific",
    -0.5: "bad bland burnt disappointing greasy poor soggy stale tasteless",
    -1.0: "appalling awful disgusting dreadful hate horrible inedible terrible worst",
}

# A scorer takes a DataFrame and the name of its text column, and adds SCORE_COLUMN.
Scorer = Callable[[DataFrame, str], DataFrame]
Analyser = Callable[[str], float]


def tokenize_with_negation(text: Column) -> Column:
    """Tokenize text into an ordered array of (``word``, ``negated``) structs."""

    def flag_negations(tokens: Column) -> Column:
        return transform(
            tokens,
            lambda word, index: struct(
                word.alias("word"),
                get(tokens, index - 1)
                .isin(*NEGATIONS)
                .eqNullSafe(True)
                .alias("negated"),
            ),
        )

    # The one-element array binds the tokens to a lambda variable, so the text is split only once.
    return transform(array(words(text)), flag_negations)[0]


def make_lexicon_scorer(lexicon: DataFrame) -> Scorer:
    """Build a scorer that averages the polarity of words found in ``lexicon``, or 0 if none match.

    A small lexicon is inlined in the expression to avoid a shuffle. A larger one is joined.
    """

    def score(df: DataFrame, text: str) -> DataFrame:
        entries = (
            lexicon.select("word", "polarity").limit(MAX_INLINE_WORDS + 1).collect()
        )
        if len(entries) > MAX_INLINE_WORDS:
            return _score_by_join(df, text, lexicon)
        return df.withColumn(SCORE_COLUMN, _score_inline(col(text), dict(entries)))

    return score


def score_by_everyday_words(df: DataFrame, text: str) -> DataFrame:
    """Score text like ``make_lexicon_scorer`` with a small built-in lexicon (the default scorer)."""
    polarities = {
        word: value
        for value, line in _DEFAULT_WORDS_BY_POLARITY.items()
        for word in line.split()
    }
    return df.withColumn(SCORE_COLUMN, _score_inline(col(text), polarities))


def make_analyser_scorer(make_analyser: Callable[[], Analyser]) -> Scorer:
    """Build a scorer from a custom sentiment analyser. Texts that it fails on score 0.

    ``make_analyser`` runs once per task, so it may load a model; if it raises, the job fails. The
    analyser is called once per distinct text in an Arrow batch, and scores are clamped to [-1, 1].
    """

    def score_text(analyser: Analyser, value: str) -> float:
        try:
            score = float(analyser(value))
        except Exception:
            return 0.0
        return max(-1.0, min(1.0, score)) if math.isfinite(score) else 0.0

    @pandas_udf("double")
    def score_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        analyser = make_analyser()
        for texts in batches:
            scores = {
                value: score_text(analyser, value) for value in set(texts.dropna())
            }
            yield pd.Series(
                [scores.get(value, 0.0) for value in texts], dtype="float64"
            )

    return lambda df, text: df.withColumn(SCORE_COLUMN, score_batches(text))


def _apply_negation(polarity: Column, negated: Column) -> Column:
    return polarity * when(negated, NEGATION_FACTOR).otherwise(1.0)


def _score_inline(text: Column, polarities: dict[str, float]) -> Column:
    lexicon = from_json(lit(json.dumps(polarities)), "map<string,double>")
    token_scores = array_compact(
        transform(
            tokenize_with_negation(text),
            lambda token: _apply_negation(
                try_element_at(lexicon, token["word"]), token["negated"]
            ),
        )
    )
    mean = aggregate(
        token_scores,
        array(lit(0.0), lit(0.0)),
        lambda acc, score: array(acc[0] + score, acc[1] + 1),
        lambda acc: try_divide(acc[0], acc[1]),
    )
    return coalesce(mean, lit(0.0))


def _score_by_join(df: DataFrame, text: str, lexicon: DataFrame) -> DataFrame:
    indexed = materialize(df.withColumn("_row", monotonically_increasing_id()))
    tokens = indexed.select("_row", inline(tokenize_with_negation(col(text))))
    mean_scores = (
        lookup(tokens, lexicon.select("word", "polarity"), ["word"])
        .groupBy("_row")
        .agg(avg(_apply_negation(col("polarity"), col("negated"))).alias(SCORE_COLUMN))
    )
    return (
        indexed.join(mean_scores, "_row", "left")
        .fillna({SCORE_COLUMN: 0.0})
        .drop("_row")
    )
