"""An exact word-level unigram model, used as the baseline for other language models.

Texts are ASCII-lowercased, split into words and terminated with a single end token.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    size,
)

from starmart.llm.columns import pack, unpack
from starmart.llm.pruning import most_frequent
from starmart.llm.texts import Pieces, map_text_blocks, split_words, with_text_columns
from starmart.operators.skew import skew_aware_lookup
from starmart.sources.scratch import materialize

# Uppercase, so it cannot collide with a lowercased word.
END_TOKEN = "E"
HEAD_TOKENS = 2**18

_HEAD_TOKEN_BYTES = 32


def tokenize(texts: pa.Array) -> Pieces:
    """Split each text into ASCII-lowercased words followed by ``END_TOKEN``."""
    return split_words(
        pc.binary_join_element_wise(pc.ascii_lower(texts), END_TOKEN, " ")
    )


def count_unigrams(train_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Return a materialized table of each distinct training ``token`` and its ``count``."""

    def count_block(texts: pa.Array) -> dict:
        tokens = tokenize(texts)
        return {"token": tokens.distinct, "count": tokens.frequencies()}

    partial_counts = map_text_blocks(
        train_df, text_col, count_block, "token string, count long"
    )
    return materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )


def score_unigrams(
    docs: DataFrame,
    counts: DataFrame,
    keep: Sequence[Column | str] = ("doc_id",),
    head_tokens: int = HEAD_TOKENS,
    text_col: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns and ``base_score``, the add-0.5 smoothed log10 probability.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``. These four
    columns overwrite ``keep`` columns of the same name. Null or empty text is scored as just the
    end token. Duplicate rows are preserved. If there are no training tokens, every score is 0.

    Up to ``head_tokens`` frequent short tokens are broadcast and scored at scan time. The rest are
    joined to their counts, so this setting only affects shuffle volume.
    """
    total, vocab_size = counts.select(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    head_bc = docs.sparkSession.sparkContext.broadcast(_top_tokens(counts, head_tokens))

    def score_head(texts: pa.Array) -> dict:
        tokens = tokenize(texts)
        matches = head_bc.value["count"].take(
            pc.index_in(tokens.distinct, head_bc.value["token"])
        )
        head_counts = matches.fill_null(0).to_numpy()
        is_tail = head_counts[tokens.codes] == 0
        offsets = np.searchsorted(tokens.owners[is_tail], np.arange(len(texts) + 1))
        return {
            "n_tokens": tokens.counts(),
            "head_gain": tokens.sums(np.log10(2 * head_counts + 1)),
            "tail": pa.ListArray.from_arrays(
                offsets, tokens.distinct.take(tokens.codes[is_tail])
            ),
        }

    # A token's gain is its log10 probability minus that of an out-of-vocabulary token.
    packed_df = pack(docs, *keep, text=col(text_col))
    schema_ddl = "n_tokens long, head_gain double, tail array<string>"
    packed_df = materialize(
        with_text_columns(packed_df, "text", score_head, schema_ddl)
        .drop("text")
        .withColumns({"row": monotonically_increasing_id(), "n_tail": size("tail")})
    )
    tail_tokens = packed_df.select("row", explode("tail").alias("token"))
    tail_scores = (
        skew_aware_lookup(tail_tokens, counts, ["token"])
        .groupBy("row")
        .agg(
            count("*").alias("known"), F.sum(log10(2 * col("count") + 1)).alias("gain")
        )
    )
    oov_log_prob = -math.log10(2 * total + vocab_size + 1)
    return unpack(
        packed_df.join(tail_scores, "row", "left").fillna(0, ["known", "gain"]),
        {
            "n_tokens": col("n_tokens"),
            "n_known": col("n_tokens") - col("n_tail") + col("known"),
            "train_tokens": lit(total).cast("long"),
            "base_score": col("n_tokens") * oov_log_prob
            + col("head_gain")
            + col("gain"),
        },
    )


def _top_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short tokens without sorting them."""
    short_tokens = counts.filter(octet_length("token") <= _HEAD_TOKEN_BYTES)
    return most_frequent(short_tokens, limit).toArrow().combine_chunks()
