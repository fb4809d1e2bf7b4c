"""Text quality classifier trained on trusted positives and unlabelled text (PU learning).

The class prior, the fraction of high-quality text in the corpus, is estimated by best-bin
estimation (Garg et al., "Mixture Proportion Estimation and PU Learning", 2021). A linear model then
minimises the non-negative unbiased risk (Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator", 2017). Features are computed on the executors, and the model is fitted
on a bounded sample.
"""

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from starmart.llm import measures
from starmart.llm.columns import pack, seeded_uniform, unpack
from starmart.llm.texts import (
    WORD,
    byte_lengths,
    flat_bytes,
    split_words,
    with_text_columns,
)
from starmart.sources.scratch import materialize

SAMPLE_ROWS = 10_000
THRESHOLD = 0.3

# Byte classes used for the bigram features. All other bytes fall into one additional class.
_BYTE_KINDS = (
    ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    ascii_uppercase.encode(),
    digits.encode(),
    measures.WHITE_SPACE,
    b".,;:'\"()-",
    b"!?",
    measures.SYMBOLS,
)
_KINDS = len(_BYTE_KINDS) + 1
_KIND_OF_BYTE = bytes(
    next(
        (index for index, members in enumerate(_BYTE_KINDS) if byte in members),
        _KINDS - 1,
    )
    for byte in range(256)
)
_WORD_LENGTHS = 12
_WORD_BUCKETS = 128
_FEATURES = _KINDS**2 + _WORD_LENGTHS + _WORD_BUCKETS + 3

_FOLDS = 4
_TRAINING_STEPS = 400
_REGULARIZATION = 0.005


@dataclass(frozen=True)
class QualityModel:
    """Linear model of the log odds that a text is high quality. The last weight is the bias."""

    weights: np.ndarray
    prior: float


def train_classifier(
    positives: DataFrame,
    unlabelled: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    prior: float | None = None,
    text: str = "text",
) -> QualityModel:
    """Train on at most ``sample_rows`` distinct, untruncated texts per input, sampled by hash.

    ``unlabelled`` represents the whole corpus and may include the positives. Duplicates count once
    and blank texts are ignored. ``prior`` is estimated if not provided. If either input has no
    usable text, the returned model accepts all documents by default.
    """
    x_pos, pos_folds = _sampled_features(positives, text, sample_rows)
    x_unl, unl_folds = _sampled_features(unlabelled, text, sample_rows)
    if not len(x_pos) or not len(x_unl):
        return QualityModel(np.zeros(_FEATURES), 0.5)
    if prior is None:
        prior = estimate_prior(
            *_cross_fitted_scores(x_pos, pos_folds, x_unl, unl_folds)
        )
    return QualityModel(fit_non_negative_risk(x_pos, x_unl, prior), prior)


def trusted_sample(
    docs: DataFrame, trusted_ids: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the documents for at most ``sample_rows`` trusted ids, without shuffling any text.

    ``trusted_ids`` must have a single column, named as in ``docs``. Null and unmatched ids are
    ignored.
    """
    (join_key,) = trusted_ids.columns
    matched_ids = (
        docs.select(join_key)
        .distinct()
        .join(trusted_ids.distinct(), join_key, "left_semi")
    )
    sampled_ids = matched_ids.orderBy(seeded_uniform(0, join_key), join_key).limit(
        sample_rows
    )
    return docs.join(broadcast(materialize(sampled_ids)), join_key, "left_semi")


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add or overwrite ``score``, the probability that the full text is high quality.

    Null or blank texts score 0. Identical texts get identical scores.
    """

    def score_batch(texts: pa.Array) -> dict:
        probability = _sigmoid((text_features(texts) * model.weights).sum(axis=1))
        return {"score": np.where(measures.n_words(texts) > 0, probability, 0.0)}

    return with_text_columns(docs, text, score_batch, "score double")


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Keep rows that score at least ``threshold``. Columns are unchanged."""
    scored = score_quality(pack(docs, text=col(text)), model)
    return unpack(scored.filter(col("score") >= threshold), {})


def text_features(texts: pa.Array) -> np.ndarray:
    """Extract byte-class bigram, word length, hashed word and repetition features for each text."""
    data, offsets = flat_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_KIND_OF_BYTE), np.uint8)
    bigrams = byte_classes[:-1] * _KINDS + byte_classes[1:]
    bigram_counts = np.zeros((len(texts), _KINDS**2))
    for i in np.flatnonzero(np.diff(offsets) > 1):
        bigram_counts[i] = np.bincount(
            bigrams[offsets[i] : offsets[i + 1] - 1], None, _KINDS**2
        )

    words = split_words(texts)

    def build_word_histogram(values: np.ndarray, bins: int) -> np.ndarray:
        flat_indices = words.owners * bins + values.astype(np.int64)
        return np.bincount(flat_indices, minlength=len(texts) * bins).reshape(-1, bins)

    length_bins = (
        np.minimum(byte_lengths(words.distinct), _WORD_LENGTHS)[words.codes] - 1
    )
    histograms = (
        bigram_counts,
        build_word_histogram(length_bins, _WORD_LENGTHS),
        build_word_histogram(words.hashes() % _WORD_BUCKETS, _WORD_BUCKETS),
    )
    bigram_freqs, *word_freqs = (
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        for counts in histograms
    )
    return np.column_stack(
        [
            np.sqrt(bigram_freqs),
            *word_freqs,
            measures.n_repeat_words(texts) / np.maximum(words.counts(), 1),
            measures.n_dup_lines(texts) / np.maximum(measures.n_lines(texts), 1),
            np.ones(len(texts)),
        ]
    ).astype(np.float32)


def estimate_prior(positive_scores: np.ndarray, unlabelled_scores: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data from held-out scores.

    Above a threshold that only positives reach, the fraction of unlabelled rows equals the prior
    times the fraction of positive rows. The threshold that minimises the upper confidence bound on
    that ratio is used.

    The estimate is biased down by one standard error. Overestimating the prior would drive the
    negative risk to zero before the negatives are learned, whereas underestimating it only slightly
    lowers the scores of high-quality texts.
    """
    thresholds = np.unique(positive_scores)
    pos_tail, unl_tail = (
        1 - np.searchsorted(np.sort(scores), thresholds) / len(scores)
        for scores in (positive_scores, unlabelled_scores)
    )
    error_margin = len(positive_scores) ** -0.5 + len(unlabelled_scores) ** -0.5
    best_index = np.argmin((unl_tail + error_margin) / pos_tail)
    # About 1/n of all positives score below the minimum of a sample of n, so correct for them.
    prior = min(
        unl_tail[best_index] / pos_tail[best_index] + 1 / len(positive_scores), 1.0
    )
    return float(prior - np.sqrt(prior * (1 - prior) / len(positive_scores)))


def fit_non_negative_risk(
    x_pos: np.ndarray, x_unl: np.ndarray, prior: float
) -> np.ndarray:
    """Fit weights that minimise ``prior * R_p+ + max(0, R_u- - prior * R_p-)`` under logistic loss.

    ``x_pos`` and ``x_unl`` are the positive and unlabelled feature matrices. The second term
    estimates the risk on negatives. If that estimate drops below zero, the model is overfitting the
    positives, so the step performs gradient ascent on it instead.
    """

    def compute_gradients(
        pos_logits: np.ndarray, unl_logits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        negative_risk = (
            np.logaddexp(0, unl_logits).mean()
            - prior * np.logaddexp(0, pos_logits).mean()
        )
        if negative_risk < 0:
            return prior * _sigmoid(pos_logits), -_sigmoid(unl_logits)
        return np.full_like(pos_logits, -prior), _sigmoid(unl_logits)

    return _gradient_descent(x_pos, x_unl, compute_gradients)


def _cross_fitted_scores(
    x_pos: np.ndarray, pos_folds: np.ndarray, x_unl: np.ndarray, unl_folds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return out-of-fold logits from a positive-versus-unlabelled classifier."""
    pos_logits = np.zeros(len(x_pos))
    unl_logits = np.zeros(len(x_unl))
    for fold in range(_FOLDS):
        pos_holdout = pos_folds == fold
        unl_holdout = unl_folds == fold
        if pos_holdout.all() or unl_holdout.all():
            continue
        weights = _gradient_descent(
            x_pos[~pos_holdout],
            x_unl[~unl_holdout],
            lambda p, u: (_sigmoid(p) - 1, _sigmoid(u)),
        )
        pos_logits[pos_holdout] = x_pos[pos_holdout] @ weights
        unl_logits[unl_holdout] = x_unl[unl_holdout] @ weights
    return pos_logits, unl_logits


def _gradient_descent(
    x_pos: np.ndarray, x_unl: np.ndarray, grad_fn: Callable
) -> np.ndarray:
    """Minimise an L2-regularised loss and return the weights.

    ``grad_fn`` returns the loss gradients with respect to the positive and unlabelled logits.
    Updates use momentum scaled by the running RMS gradient norm, with a learning rate that decays
    linearly to zero.
    """
    feature_means = np.append(x_unl[:, :-1].mean(axis=0), np.float32(0))
    x_pos = x_pos - feature_means
    x_unl = x_unl - feature_means
    penalty = np.append(
        np.full(len(feature_means) - 1, _REGULARIZATION / len(x_pos) ** 0.5), 0
    )
    weights = np.zeros(len(feature_means), np.float32)
    momentum = 0.0
    second_moment = 0.0
    for step in range(_TRAINING_STEPS):
        pos_grad, unl_grad = grad_fn(x_pos @ weights, x_unl @ weights)
        gradient = (
            pos_grad @ x_pos / len(x_pos)
            + unl_grad @ x_unl / len(x_unl)
            + penalty * weights
        )
        momentum = 0.9 * momentum + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * (gradient @ gradient)
        scale = np.sqrt(second_moment / (1 - 0.99 ** (step + 1))) + 1e-9
        weights -= 0.5 * (1 - step / _TRAINING_STEPS) * momentum / scale
    weights[-1] -= weights @ feature_means
    return weights.astype(np.float64)


def _sampled_features(
    docs: DataFrame, text: str, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample at most ``max_rows`` distinct texts and return their features and fold ids.

    Fold assignment depends only on the text itself.
    """
    sampled_texts = (
        docs.select(col(text).alias("text"), seeded_uniform(0, text).alias("draw"))
        .filter(
            (col("draw") < max_rows / max(docs.count(), 1)) & col("text").rlike(WORD)
        )
        .distinct()
    )

    def extract_features(texts: pa.Array) -> dict:
        return {"features": list(text_features(texts))}

    featurized = with_text_columns(
        sampled_texts, "text", extract_features, "features array<float>"
    )
    fold = pmod(xxhash64("draw"), _FOLDS).alias("fold")
    sample = materialize(featurized.select("draw", "features", fold))
    table = sample.orderBy("draw").limit(max_rows).toArrow()
    features = table["features"].combine_chunks().flatten().to_numpy()
    return features.reshape(-1, _FEATURES), table["fold"].to_numpy()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
