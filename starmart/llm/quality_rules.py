"""Quality rules, run as a short-circuit cascade.

Each rule's cost and selectivity are measured on a sample. The rules then run in falling order of
rejections per second, each on the texts that the earlier ones let through. For independent rules
that order has the least expected cost. It never changes which texts are kept.
"""

import time
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.llm import measures
from starmart.llm.columns import pack, unpack
from starmart.llm.measures import Measure
from starmart.llm.texts import map_text_blocks, with_text_columns


@dataclass(frozen=True)
class Rule:
    """A test that ``rejects`` texts by their ``measures``, which it gets as one array each."""

    name: str
    measures: tuple[Measure, ...]
    rejects: Callable[..., np.ndarray]


@dataclass(frozen=True)
class RuleProfile:
    """What a rule did, on its own, to the sampled texts."""

    rule: Rule
    texts: int = 0
    rejected: int = 0
    nanoseconds: int = 0

    @property
    def rejections_per_second(self) -> float:
        """The share of texts that the rule rejects, over its CPU time per text."""
        return 1e9 * self.rejected / max(self.nanoseconds, 1)


TOO_SHORT = Rule("too_short", (measures.n_words,), lambda words: words < 50)
REPETITIVE = Rule(
    "repetitive",
    (measures.n_repeat_words, measures.n_words),
    lambda repeated, words: 2 * repeated > words,
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "symbol_heavy",
        (measures.n_symbols, measures.n_words),
        lambda symbols, words: 4 * symbols > words,
    ),
    Rule(
        "odd_word_length",
        (measures.word_chars, measures.n_words),
        lambda characters, words: (characters < 2 * words) | (characters > 15 * words),
    ),
    Rule(
        "repeated_lines",
        (measures.n_dup_lines, measures.n_lines),
        lambda repeated, lines: 2 * repeated > lines,
    ),
    Rule(
        "few_letters",
        (measures.n_letters, measures.word_chars),
        lambda letters, characters: 2 * letters < characters,
    ),
    Rule(
        "shouting",
        (measures.n_capitals, measures.n_letters),
        lambda capitals, letters: 2 * capitals > letters,
    ),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[Measure] = (),
    sample_rows: int = 2000,
    text: str = "text",
) -> DataFrame:
    """Order the rules on about ``sample_rows`` rows, then run the cascade on all of them.

    Adds ``kept``, ``rejected_by`` and one column for each measure in ``report``, replacing columns
    of those names. Where several rules would reject a text, ``rejected_by`` names the one that ran
    first, which rests on timings and may differ between runs.

    Every row is judged on its own whole text, so repeated rows get the same verdict. A null text
    is empty, which is too short. An empty table stays empty.
    """
    ordered = [
        profile.rule for profile in profile_rules(docs, rules, sample_rows, text)
    ]
    return run_cascade(docs, ordered, report, text)


def drop_rejected(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text: str = "text"
) -> DataFrame:
    """The rows that ``judge_by_rules`` keeps, with their columns unchanged."""
    judged = apply_quality_rules(pack(docs, text=col(text)), rules)
    return unpack(judged.filter("kept"), {})


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 2000, text: str = "text"
) -> list[RuleProfile]:
    """Each rule's figures on a sample, best first. Rules that tie stay in the given order."""

    def try_rules(texts: pa.Array) -> dict:
        figures = defaultdict(list)
        for place, rule in enumerate(rules):
            started = time.thread_time_ns()
            rejected = rule.rejects(*(measure(texts) for measure in rule.measures))
            figures["nanoseconds"].append(time.thread_time_ns() - started)
            figures["rejected"].append(int(rejected.sum()))
            figures["texts"].append(len(texts))
            figures["place"].append(place)
        return figures

    sample = docs.select(text).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    trials = map_text_blocks(
        sample,
        text,
        try_rules,
        "place int, texts long, rejected long, nanoseconds long",
    )
    totals = trials.groupBy("place").sum("texts", "rejected", "nanoseconds").collect()
    by_place = {place: figures for place, *figures in totals}
    profiles = [
        RuleProfile(rule, *by_place.get(place, ())) for place, rule in enumerate(rules)
    ]
    return sorted(profiles, key=lambda profile: -profile.rejections_per_second)


def run_cascade(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[Measure] = (),
    text: str = "text",
) -> DataFrame:
    """``judge_by_rules`` with the rules in the given order."""

    def judge(texts: pa.Array) -> dict:
        measured = _LazyMeasures(texts)
        rejected_by = np.full(len(texts), None)
        everything = survivors = np.arange(len(texts))
        for rule in rules:
            rejected = rule.rejects(
                *(measured.of(measure, survivors) for measure in rule.measures)
            )
            rejected_by[survivors[rejected]] = rule.name
            survivors = survivors[~rejected]
        reported = {
            measure.__name__: measured.of(measure, everything) for measure in report
        }
        return reported | {
            "kept": np.isin(everything, survivors),
            "rejected_by": rejected_by,
        }

    columns = "".join(f"{measure.__name__} long, " for measure in report)
    return with_text_columns(
        docs, text, judge, columns + "kept boolean, rejected_by string"
    )


class _LazyMeasures:
    """Takes each measure of each text at most once, and only when it is asked for."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self._values = defaultdict(lambda: np.full(len(texts), -1))

    def of(self, measure: Measure, rows: np.ndarray) -> np.ndarray:
        values = self._values[measure]
        missing = rows[values[rows] < 0]
        if len(missing):
            values[missing] = measure(self._texts.take(missing))
        return values[rows]
