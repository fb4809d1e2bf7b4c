"""Language identification using character n-gram models with interpolated Kneser-Ney smoothing.

Spark counts the character n-grams of all labelled texts and derives the continuation counts. Each
language's model is stored as sorted hash arrays, which tasks query by binary search. A text is
assigned the language with the lowest per-character cross-entropy. The prediction is rejected if
held-out texts in that language rarely have a cross-entropy that high.

The models use only lowercase letters and marks. Other characters end a word and reset the context.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count_if,
    floor,
    length,
    lpad,
    substring,
)

from starmart.llm.columns import seeded_uniform
from starmart.llm.pruning import most_frequent
from starmart.llm.texts import (
    iter_blocks,
    flat_bytes,
    split_words,
    sanitize_text,
    with_text_columns,
)
from starmart.llm.workers import prepare_workers
from starmart.operators.frames import union_all
from starmart.sources.scratch import materialize

UNDETERMINED = "und"
ORDER = 4
MAX_GRAMS = 1_000_000
MAX_LANGUAGES = 1000
REJECTION_RATE = 0.005

_CALIBRATION_SHARE = 0.1
_STEPS_PER_BIT = 100
_UNSEEN_CHARACTER = 2**-16
_GAP = " " * (ORDER - 1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class HashArray:
    """A lookup table of numeric values keyed by sorted 64-bit hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sums(cls, hashes: np.ndarray, values: np.ndarray) -> "HashArray":
        """Build a table by summing the values for each distinct hash."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        return cls(unique_hashes, np.bincount(inverse, values))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or 0 if it is missing."""
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], 0.0)


@dataclass(frozen=True)
class CharacterModel:
    """Kneser-Ney model: ``discounted`` n-gram probabilities and their sum per context, ``spent``."""

    discounted: HashArray
    spent: HashArray

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each row's last code point given its context."""
        prob = _UNSEEN_CHARACTER
        for order in range(1, ORDER + 1):
            backoff_weight = 1 - self.spent.get(_hash_rows(ngrams[:, -order:-1]))
            prob = (
                self.discounted.get(_hash_rows(ngrams[:, -order:]))
                + backoff_weight * prob
            )
        return -np.log2(prob)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models, with counts of held-out texts at or above each cross-entropy bin."""

    models: dict[str, CharacterModel]
    reached: dict[str, np.ndarray]

    def identify(self, texts: pa.Array, rejection_rate: float) -> dict:
        """Compute the ``identify_language`` output columns for a block of texts."""
        bits, lengths = self._total_bits(texts)
        lang = np.array([*self.models] or [UNDETERMINED], object)[bits.argmin(axis=0)]
        entropy = bits.min(axis=0) / np.maximum(lengths, 1)
        posterior = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
        p_value = np.ones(len(texts))
        for language, counts in self.reached.items():
            bins = (entropy[lang == language] * _STEPS_PER_BIT).astype(int)
            p_value[lang == language] = (1 + counts.take(bins, mode="clip")) / (
                1 + counts[0]
            )
        is_scorable = _has_letter(texts) & bool(self.models)
        return {
            "lang_pred": np.where(is_scorable, lang, UNDETERMINED),
            "score": is_scorable
            * posterior
            * p_value
            / np.maximum(p_value, rejection_rate),
            "cross_entropy": pa.array(entropy, mask=~is_scorable),
            "rejected": ~is_scorable | (p_value < rejection_rate),
        }

    def _total_bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return total bits per language and text, and the number of scored characters per text."""
        words = split_words(texts)
        ngrams, ngram_ids, word_ids = _extract_ngrams(words.distinct)

        def sum_per_text(ngram_values: np.ndarray) -> np.ndarray:
            return words.sums(
                np.bincount(word_ids, ngram_values[ngram_ids], len(words.distinct))
            )

        bits = [sum_per_text(model.bits(ngrams)) for model in self.models.values()]
        return np.array(bits or [np.zeros(len(texts))]), sum_per_text(
            np.ones(len(ngrams))
        )


def train_language_models(
    labelled: DataFrame,
    max_grams: int = MAX_GRAMS,
    lang: str = "lang",
    text: str = "text",
) -> LanguageModels:
    """Train on the full text of every row that has a language label and at least one letter.

    ``max_grams`` is split evenly across languages to bound the broadcast size. Beyond that limit, a
    language's rarest n-grams are pruned and their probability mass goes to lower orders. Rejection
    is calibrated on a 10% holdout of the distinct texts, using models fitted on the rest.
    """
    examples = labelled.filter(col(lang).isNotNull()).select(
        col(lang).cast("string").alias("lang"),
        (seeded_uniform(0, text) < _CALIBRATION_SHARE).alias("calibrates"),
        sanitize_text(text).alias("text"),
    )
    counts = materialize(_count_grams(examples))
    num_languages = counts.select("lang").distinct().count()
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"{lang} has {num_languages} values, which cannot all be languages"
        )
    limit = max_grams // max(num_languages, 1)

    holdout_models = LanguageModels(
        _fit_kneser_ney(counts.filter(~col("calibrates")), limit), {}
    )
    histograms = (
        identify_language(examples.filter("calibrates"), holdout_models)
        .filter((col("lang") == col("lang_pred")) & col("cross_entropy").isNotNull())
        .groupBy("lang", floor(col("cross_entropy") * _STEPS_PER_BIT).alias("step"))
        .count()
        .groupBy("lang")
        .agg(collect_list(array("step", "count")))
    )
    tail_counts = {
        language: np.append(
            np.cumsum(np.bincount(*np.array(histogram).T)[::-1])[::-1], 0
        )
        for language, histogram in histograms.collect()
    }
    return LanguageModels(_fit_kneser_ney(counts, limit), tail_counts)


def identify_language(
    docs: DataFrame,
    models: LanguageModels,
    rejection_rate: float = REJECTION_RATE,
    text: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and its ``cross_entropy``.

    ``rejected`` flags texts that fit even that language poorly, with a false rejection rate of
    about ``rejection_rate``. ``score`` is the posterior probability among the trained languages,
    scaled down for rejected texts. Ties are broken by language name. Texts that are null or have no
    letters are labelled ``und``, rejected and scored 0, as are all texts if there are no models.
    Rows are processed independently, and the four output columns overwrite any of the same name.
    """
    models_bc = docs.sparkSession.sparkContext.broadcast(models)
    return with_text_columns(
        docs,
        text,
        lambda texts: models_bc.value.identify(texts, rejection_rate),
        "lang_pred string, score double, cross_entropy double, rejected boolean",
    )


def _count_grams(df: DataFrame) -> DataFrame:
    """Count the highest-order n-grams by language and training/calibration split."""
    prepare_workers(df.sparkSession)

    def count(batches):
        for batch in batches:
            indexed = pa.table(batch).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            groups = indexed.group_by(["lang", "calibrates"], use_threads=False)
            for group in groups.aggregate([("row", "list")]).to_pylist():
                for texts in iter_blocks(batch["text"].take(group.pop("row_list"))):
                    words = split_words(texts.filter(_has_letter(texts)))
                    ngrams, ngram_ids, word_ids = _extract_ngrams(words.distinct)
                    ngram_counts = {
                        "gram": pa.array(
                            ngrams.view(f"<U{ORDER}").ravel(), pa.string()
                        ),
                        "count": np.bincount(
                            ngram_ids, words.frequencies()[word_ids]
                        ).astype(np.int64),
                    }
                    labels = {
                        name: pa.repeat(value, len(ngrams))
                        for name, value in group.items()
                    }
                    yield pa.record_batch(labels | ngram_counts)

    block_counts = df.mapInArrow(
        count, "lang string, calibrates boolean, gram string, count long"
    )
    return block_counts.groupBy("lang", "calibrates", "gram").agg(
        F.sum("count").alias("count")
    )


def _fit_kneser_ney(counts: DataFrame, limit: int) -> dict[str, CharacterModel]:
    """Fit Kneser-Ney models of at most ``limit`` n-grams each from the highest-order counts."""
    counts_by_order = [
        counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    ]
    for _ in range(ORDER - 1):
        # Lower orders use continuation counts: the number of distinct preceding characters.
        suffix = substring("gram", 2, ORDER).alias("gram")
        counts_by_order.append(counts_by_order[-1].groupBy("lang", suffix).count())
    context = substring("gram", 1, length("gram") - 1)
    ngrams = materialize(
        union_all(counts_by_order).withColumns(
            {"order": length("gram"), "context": context}
        )
    )
    totals = ngrams.groupBy("lang", "context").agg(F.sum("count").alias("total"))
    n1, n2 = (count_if(col("count") == frequency) + 1 for frequency in (1, 2))
    discounts = ngrams.groupBy("lang", "order").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    discounted_prob = (col("count") - col("discount")) / col("total")
    entries = (
        most_frequent(ngrams, limit, ["lang"])
        .join(totals, ["lang", "context"])
        .join(broadcast(discounts), ["lang", "order"])
        .select(
            "lang",
            lpad("gram", ORDER, "\0").alias("gram"),
            discounted_prob.alias("share"),
        )
        .toArrow()
    )
    models = {}
    for language in sorted(entries["lang"].unique().to_pylist()):
        subset = entries.filter(pc.field("lang") == language).sort_by("gram")
        codes = _code_points(subset["gram"].combine_chunks().cast(pa.string())).reshape(
            -1, ORDER
        )
        models[language] = CharacterModel(
            HashArray.of_sums(_hash_rows(codes), subset["share"].to_numpy()),
            HashArray.of_sums(_hash_rows(codes[:, :-1]), subset["share"].to_numpy()),
        )
    return models


def _extract_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams as code point rows, and each occurrence's n-gram and word index."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", _GAP)
    padded = pc.binary_join_element_wise(letters, _GAP, "")
    codes = np.concatenate([np.full(ORDER, ord(" "), "<u4"), _code_points(padded)])
    windows = sliding_window_view(codes, ORDER)[1:]
    word_ids = np.repeat(np.arange(len(words)), pc.utf8_length(padded).to_numpy())
    positions = np.flatnonzero(
        (windows[:, -1] != ord(" ")) | (windows[:, -2] != ord(" "))
    )
    encoded = pa.array(_hash_rows(windows)[positions]).dictionary_encode()
    unique_positions = np.zeros(len(encoded.dictionary), np.int64)
    unique_positions[encoded.indices.to_numpy()] = positions
    return windows[unique_positions], encoded.indices.to_numpy(), word_ids[positions]


def _code_points(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(
        flat_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Leading zeros do not affect the hash."""
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = (hashes + column) * _MULTIPLIER
    return hashes


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
