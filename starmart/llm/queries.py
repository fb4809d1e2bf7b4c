"""Queries that run the corpus operators on a data directory with production settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    xxhash64,
)

from starmart.llm import (
    bpe,
    context_mixing,
    language_id,
    measures,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    sharding,
    token_counts,
    unigrams,
    vector_search,
)
from starmart.llm.texts import word_count
from starmart.llm.tokenizer_files import tokenizer_path
from starmart.sources.raw import get_table_path
from starmart.sources.scratch import materialize, new_scratch_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
ENCODING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (3, 1, 2)
MIX_RATIO = 1.5
MIX_EPOCHS = 2
SHARDS = 24
RECORD_OVERHEAD_BYTES = 8


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality probability, training on positives outside a 20% holdout."""
    docs = read_documents(spark, data_dir)
    scored_df = quality_classifier.score_quality(
        docs, train_quality_model(docs, data_dir)
    )
    predicted = (
        (col("score") >= quality_classifier.THRESHOLD).cast("int").alias("predicted")
    )
    return scored_df.select("doc_id", _is_held_out(5, 0), "score", predicted)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes the rules."""
    report = (
        measures.n_words,
        measures.word_chars,
        measures.n_symbols,
        measures.n_dup_lines,
        measures.n_repeat_words,
    )
    evaluated_df = quality_rules.apply_quality_rules(
        read_documents(spark, data_dir), report=report
    )
    is_short = quality_rules.TOO_SHORT.rejects(col("n_words"))
    failed = is_short | quality_rules.REPETITIVE.rejects(
        col("n_repeat_words"), col("n_words")
    )
    measure_cols = (measure.__name__ for measure in report)
    return evaluated_df.select(
        "doc_id", *measure_cols, failed.alias("base_failed"), "kept"
    )


def cached_token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. Without a ``cache_dir``, the cache starts empty."""
    counts_df = token_counts.count_tokens(
        read_documents(spark, data_dir),
        token_counts.TokenCounter.from_file(tokenizer_path(COUNTING_TOKENIZER)),
        cache_dir or new_scratch_path(spark, "token-counts"),
        keep=["doc_id", _text_bytes().alias("n_bytes")],
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token IDs and decoded text."""
    return encode_documents(read_documents(spark, data_dir)).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a mix sized at 150% of the corpus."""
    docs = read_documents(spark, data_dir)
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    mix_df = plan_mix(sizes_df, col("size"))
    return mix_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for each vector whose ID is a multiple of 100."""
    embeddings = spark.read.parquet(get_table_path(data_dir, "embeddings"))
    vectors = vector_search.quantize(embeddings, scale=1024)
    queries = vectors.filter(col("vec_id") % 100 == 0)
    return vector_search.top_k(vector_search.build_index(vectors), queries, k=10)


def document_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write byte-balanced shards with identical texts adjacent, and return a manifest."""
    size = _text_bytes() + RECORD_OVERHEAD_BYTES
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    sharded_df = sharding.assign_shards(
        docs, SHARDS, xxhash64("text"), size, col("doc_id")
    )
    return sharding.write_shards(
        sharded_df, output or new_scratch_path(spark, "shards")
    ).select(
        "doc_id",
        size.alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-mixing and unigram models."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(5, 1)
    train_df = docs.filter(~held_out)
    scored_df = context_mixing.score_texts(
        docs, context_mixing.train_context_mixer(train_df)
    )
    keep_cols = ["doc_id", held_out, "score", "bits_per_byte"]
    return unigrams.score_unigrams(
        scored_df, unigrams.count_unigrams(train_df), keep_cols
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(4, 2)
    models = language_id.train_language_models(docs.filter(~held_out))
    return language_id.identify_language(docs, models).select(
        "doc_id", held_out, "lang_pred", "score", "cross_entropy", "rejected"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using two-word shingles."""
    similarity = near_duplicates.Similarity(shingle_words=2)
    return near_duplicates.near_duplicate_classes(
        read_documents(spark, data_dir), similarity
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def train_quality_model(
    docs: DataFrame, data_dir: str
) -> quality_classifier.QualityModel:
    """Train the classifier with a 20% holdout, using ``quality == 1`` as trusted positives."""
    train_df = docs.filter(~_is_held_out(5, 0))
    labels = docs.sparkSession.read.parquet(get_table_path(data_dir, "labels"))
    positive_ids = labels.filter(col("quality") == 1).select("doc_id")
    positives = quality_classifier.trusted_sample(train_df, positive_ids)
    return quality_classifier.train_classifier(positives, train_df)


def plan_mix(docs: DataFrame, size: Column) -> DataFrame:
    """Add each document's number of copies in the default source mix."""
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, size, MIX_RATIO, MIX_EPOCHS)


def encode_documents(docs: DataFrame) -> DataFrame:
    """Encode documents as token ``ids`` in the default vocabulary, with verification digests."""
    vocabulary = bpe.Vocabulary.from_file(tokenizer_path(ENCODING_TOKENIZER))
    return bpe.encode_texts(docs, vocabulary, with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag rows whose ``doc_id`` hashes to ``fold``. Rows with a null ID are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _text_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")
