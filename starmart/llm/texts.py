"""Text and word helpers for Spark columns and the Arrow blocks processed by Python tasks.

A word is a run of characters other than ASCII whitespace. Null text is treated as empty, and
invalid UTF-8 is replaced with U+FFFD. Tasks process one block of whole texts at a time, so working
memory scales with ``BLOCK_BYTES`` or the longest text rather than the partition size.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.workers import prepare_workers

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 2**20

BlockFunction = Callable[[pa.Array], Mapping[str, object]]


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 with U+FFFD and null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def word_count(text: Column | str) -> Column:
    """Count the words in the text."""
    return regexp_count(coalesce(text, lit("")), lit(WORD)).cast("long")


def with_text_columns(
    docs: DataFrame, text_col: str, func: BlockFunction, schema_ddl: str
) -> DataFrame:
    """Add the columns in ``schema_ddl``, computed by ``func`` for each text in a block."""
    prepare_workers(docs.sparkSession)
    return_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(return_type)

    @arrow_udf(return_type)
    def process_blocks(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(func(block), schema=schema) for block in iter_blocks(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    result = process_blocks(sanitize_text(text_col))
    return docs.withColumns({name: result[name] for name in return_type.names})


def map_text_blocks(
    docs: DataFrame, text_col: str, func: BlockFunction, schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each block of texts, producing any number of rows per block."""
    prepare_workers(docs.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_blocks(batch.column(0)):
                yield pa.record_batch(func(block), schema=schema)

    return docs.select(sanitize_text(text_col).alias("text")).mapInArrow(
        process_blocks, schema_ddl
    )


def iter_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of about ``BLOCK_BYTES``, without splitting a text."""
    sizes = byte_lengths(texts)
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // BLOCK_BYTES)) + 1
    for start, stop in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:stop].cast(pa.string())


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's concatenated bytes and the offsets that delimit each text."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Pieces:
    """The dictionary-encoded segments (words or lines) of a block's texts, in order.

    Segment ``i`` belongs to text ``owners[i]`` and has the value ``distinct[codes[i]]``.
    """

    n_texts: int
    owners: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Pieces":
        """Build from one list per text, dropping empty and whitespace-only segments."""
        segments = lists.flatten()
        is_non_blank = pc.and_not(
            pc.not_equal(segments, ""), pc.ascii_is_space(segments)
        )
        encoded = segments.filter(is_non_blank).dictionary_encode()
        text_indices = pc.list_parent_indices(lists).filter(is_non_blank).to_numpy()
        return cls(
            len(lists), text_indices, encoded.indices.to_numpy(), encoded.dictionary
        )

    def counts(self) -> np.ndarray:
        """Count the segments in each text."""
        return np.bincount(self.owners, minlength=self.n_texts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each text's segments, given one value per distinct segment."""
        return np.bincount(self.owners, values[self.codes], self.n_texts)

    def frequencies(self) -> np.ndarray:
        """Count the occurrences of each distinct segment in the block."""
        return np.bincount(self.codes, minlength=len(self.distinct))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each segment that is stable across blocks."""
        byte_strings = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64)[
            self.codes
        ]


def split_words(texts: pa.Array) -> Pieces:
    """Split a block of texts into words."""
    return Pieces.of_lists(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> Pieces:
    """Split a block of texts into non-blank lines. Line feed is the only line terminator."""
    return Pieces.of_lists(pc.split_pattern(texts, "\n"))
