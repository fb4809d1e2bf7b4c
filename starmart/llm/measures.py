"""Text quality metrics. Each function returns one integer count per text in a batch."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa

from starmart.llm.texts import flat_bytes, split_lines, split_words

Measure = Callable[[pa.Array], np.ndarray]

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b"\t\n\v\f\r "
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_LEADING_BYTES = bytes(range(0xC0, 0x100))


def n_words(texts: pa.Array) -> np.ndarray:
    """Count whitespace-delimited words."""
    data, offsets = flat_bytes(texts)
    is_space = _byte_mask(data, WHITE_SPACE)
    follows_boundary = np.concatenate([[True], is_space])
    follows_boundary[offsets] = True
    return _count_per_text(follows_boundary[:-1] & ~is_space, offsets)


def word_chars(texts: pa.Array) -> np.ndarray:
    """Count Unicode code points, excluding ASCII whitespace."""
    data, offsets = flat_bytes(texts)
    return np.diff(offsets) - _count_per_text(
        _byte_mask(data, WHITE_SPACE + _CONTINUATION_BYTES), offsets
    )


def n_symbols(texts: pa.Array) -> np.ndarray:
    """Count occurrences of the characters in ``SYMBOLS``."""
    return _count_bytes(texts, SYMBOLS)


def n_capitals(texts: pa.Array) -> np.ndarray:
    """Count uppercase ASCII letters."""
    return _count_bytes(texts, ascii_uppercase.encode())


def n_letters(texts: pa.Array) -> np.ndarray:
    """Count ASCII letters and all non-ASCII characters."""
    return _count_bytes(
        texts, (ascii_lowercase + ascii_uppercase).encode() + _LEADING_BYTES
    )


def n_lines(texts: pa.Array) -> np.ndarray:
    """Count non-blank lines."""
    return split_lines(texts).counts()


def n_dup_lines(texts: pa.Array) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line in the same text."""
    lines = split_lines(texts)
    _, first_indices = np.unique(
        _composite_key(lines.owners, lines.codes), return_index=True
    )
    return lines.counts() - np.bincount(
        lines.owners[first_indices], minlength=len(texts)
    )


def n_repeat_words(texts: pa.Array) -> np.ndarray:
    """Count words covered by a repeated word trigram, including its first occurrence."""
    words = split_words(texts)
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    trigrams = _composite_key(
        words.owners[starts], *(words.codes[starts + i] for i in range(3))
    )
    _, trigram_ids, occurrences = np.unique(
        trigrams, return_inverse=True, return_counts=True
    )
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[starts[occurrences[trigram_ids] > 1, None] + np.arange(3)] = True
    return np.bincount(words.owners[is_covered], minlength=len(texts))


def _composite_key(key: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Combine columns of small non-negative integers into one collision-free key per row."""
    for column in columns:
        base = int(column.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * base >= 2**63:
            key = np.unique(key, return_inverse=True)[1]
        key = key * base + column
    return key


def _count_bytes(texts: pa.Array, values: bytes) -> np.ndarray:
    data, offsets = flat_bytes(texts)
    return _count_per_text(_byte_mask(data, values), offsets)


def _byte_mask(data: np.ndarray, values: bytes) -> np.ndarray:
    table = bytes(byte in values for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def _count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
