"""Token counting with a cache keyed by content digest, so each text is tokenized only once.

The cache is an append-only Parquet table of ``digest`` and ``n_tokens``, partitioned by tokenizer
version digest. Each run appends the counts for its distinct cache misses.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, sha2, unhex

from starmart.llm.columns import pack, unpack
from starmart.llm.texts import sanitize_text, with_text_columns
from starmart.operators.skew import skew_aware_lookup
from starmart.sources.filesystem import Folder
from starmart.sources.scratch import materialize

# Maximum number of uncached digests (32 bytes each) to broadcast for filtering texts at scan time.
CACHE_MISS_THRESHOLD = 100_000


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens using a tokenizers ``.json`` file or a sentencepiece ``.model`` file.

    Special tokens, truncation and padding are disabled.
    """

    suffix: str
    content: bytes

    @classmethod
    def from_file(cls, path: Path | str) -> "TokenCounter":
        """Load a counter from a tokenizer file."""
        path = Path(path)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path.name} is neither a .json nor a .model tokenizer")
        return cls(path.suffix, path.read_bytes())

    @property
    def version(self) -> str:
        """A digest of the tokenizer file and library version, which determine a text's count."""
        library = tokenizers if self.suffix == ".json" else sentencepiece
        release = f"{library.__name__} {library.__version__}\n"
        return hashlib.sha256(release.encode() + self.content).hexdigest()

    def count(self, texts: pa.Array) -> list[int]:
        """Count the tokens in each text."""
        return [len(self._encode(text)) for text in texts.to_pylist()]

    @cached_property
    def _encode(self) -> Callable[[str], Sequence]:
        if self.suffix == ".model":
            return sentencepiece.SentencePieceProcessor(model_proto=self.content).encode
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: tokenizer.encode(text, add_special_tokens=False)


def count_tokens(
    docs: DataFrame,
    counter: TokenCounter,
    cache_dir: str,
    keep: Sequence[Column | str] = ("doc_id",),
    normalise: Callable[[Column], Column] = lambda text: text,
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``keep`` columns, ``n_tokens`` and a ``cached`` flag for cache hits.

    The full text is hashed and tokenized after applying ``normalise``, with null treated as empty
    and invalid bytes replaced with U+FFFD. Duplicate rows are preserved. The two new columns
    overwrite ``keep`` columns of the same name. Empty input returns no rows and adds no cache
    entries.

    Texts are shuffled only when there are many cache misses; otherwise only their digests are.
    Rerunning after a crash may append duplicate cache entries, which is harmless.
    """
    content = sanitize_text(normalise(col(text_col)))
    digest = unhex(sha2(content, 256))
    hashed_df = materialize(pack(docs, *keep, digest=digest))

    cache = Folder(docs.sparkSession, cache_dir) / f"tokenizer={counter.version}"
    cache.create()
    cache_df = docs.sparkSession.read.schema("digest binary, n_tokens long").parquet(
        cache.path
    )
    cache_df = cache_df.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    is_hit = col("n_tokens").isNotNull()
    cache_stats = Observation()
    lookup_df = materialize(
        hashed_df.select("digest")
        .distinct()
        .join(cache_df, "digest", "left")
        .observe(
            cache_stats,
            count_if(is_hit).alias("hits"),
            count_if(~is_hit).alias("misses"),
        )
    )
    counts_df = lookup_df.filter(is_hit).withColumn("cached", lit(True))

    if cache_stats.get["misses"]:
        misses_df = lookup_df.filter(~is_hit).select("digest")
        texts_df = docs.select(digest.alias("digest"), content.alias("text"))
        if cache_stats.get["misses"] <= min(
            CACHE_MISS_THRESHOLD, cache_stats.get["hits"]
        ):
            uncached_df = texts_df.join(broadcast(misses_df), "digest").dropDuplicates(
                ["digest"]
            )
        else:
            # Deduplicate first: duplicates are dropped map-side and the join reuses the shuffle.
            uncached_df = texts_df.dropDuplicates(["digest"]).join(misses_df, "digest")
        new_counts_df = materialize(_compute_token_counts(uncached_df, counter))
        new_counts_df.write.mode("append").parquet(cache.path)
        counts_df = counts_df.unionByName(
            new_counts_df.withColumn("cached", lit(False))
        )

    joined_df = skew_aware_lookup(hashed_df, counts_df, ["digest"])
    return unpack(joined_df, {"n_tokens": col("n_tokens"), "cached": col("cached")})


def _compute_token_counts(df: DataFrame, counter: TokenCounter) -> DataFrame:
    counter_bc = df.sparkSession.sparkContext.broadcast(counter)
    return with_text_columns(
        df,
        "text",
        lambda texts: {"n_tokens": counter_bc.value.count(texts)},
        "n_tokens long",
    ).select("digest", "n_tokens")
