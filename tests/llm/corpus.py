"""Small test corpora. All texts are synthetic, including the malformed ones."""

import random
import re
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart.operators.frames import create_local_df

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Names that the operators use for their own columns.
CONFLICTING_COLUMN_NAMES = (
    "record score kept size draw count row ids shard slot range point digest n_tokens n_words"
    " address target copies token node held_out cached tail gram lang_pred"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "One two",
    "12 34 !?",
    "a a a a",
    "a b c x a b c",
    "line\nline\n\n \nline\r\nline",
    "no\xa0break wide\x85next\x1cfile \x00nul",
    "ÉCOLE école İstanbul ǅ ß",
    "日本語のテキスト 🙂🙃 𝒜𝟘",
    "it's they'll I'M we've<|endoftext|>  next <s> </s> <unk> ▁x  ",
    "#*$%&|<> ###",
]


def prose(seed: int, length: int = 120) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri vo pe du".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
    )


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Build documents with nulls in every column, unusual and very long texts, and duplicates."""
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(12)),
        prose(0),
        mutate_text(prose(1), 1, 0),
    ]
    texts += [prose(99, 220_000), "z" * 40_000]
    langs = ["aa", "bb", None]
    sources = ["web", "Web", "é", None, "web"]
    rows = [(n, text, langs[n % 3], sources[n % 5]) for n, text in enumerate(texts)]
    bad_id_rows = [
        (None, prose(50), "aa", "web"),
        (None, None, None, None),
        (3, prose(51), "bb", "é"),
    ]
    return rows + [rows[20]] * 2 + bad_id_rows


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in split_words(text)]


def is_held_out(doc_id: int | None, num_folds: int, fold: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables with extra, conflicting columns and return the data directory."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, schema)
        for column_name in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(column_name, pa.repeat("mine", len(table)))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
