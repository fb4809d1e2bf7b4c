"""Streaming byte-level BPE: the encoder is a transducer and the decoder a state machine.

Appending text can change only the last few tokens. That distance, the lookahead, is derived from
the merge list (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder emits
every token before the lookahead, so its state has constant size even within a multi-megabyte word.
Output matches the tokenizers library.
"""

import codecs
import json
import re
import sys
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, arrow_udf, coalesce
from tokenizers import Regex, normalizers

from starmart.llm.texts import iter_blocks, sanitize_text
from starmart.llm.workers import prepare_workers

CHUNK = 16_384

_ID_TYPE = "i"
_NO_MERGE = sys.maxsize
_MAX_CACHED_PIECES = 2**18
_MAX_CACHED_PIECE_LENGTH = 32
# Vocabulary files map these bytes to the same code points, and all others to code points from 256.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_BYTE_OF_CHARACTER = dict(enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)), 256))


def encode_texts(
    docs: DataFrame,
    vocabulary: "Vocabulary",
    with_decoded: bool = False,
    text: str = "text",
) -> DataFrame:
    """Add the full text's token ``ids`` and, optionally, the text ``decoded`` from them.

    Null or empty text yields no tokens. Special tokens in the text are recognized, but none are
    inserted. Rows are processed independently, so there is no shuffle and duplicates are preserved.
    Existing columns with the same names are overwritten.
    """
    prepare_workers(docs.sparkSession)
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    output_types = {"ids": "array<int>"} | (
        {"decoded": "string"} if with_decoded else {}
    )

    @arrow_udf(", ".join(f"{name} {dtype}" for name, dtype in output_types.items()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in (block for texts in batches for block in iter_blocks(texts)):
            ids = [vocab_bc.value.encode(doc) for doc in block.to_pylist()]
            columns = [pa.array(ids, pa.list_(pa.int32()))]
            if with_decoded:
                columns.append(pa.array(map(vocab_bc.value.decode, ids), pa.string()))
            yield pa.StructArray.from_arrays(columns, list(output_types))

    encoded = encode(sanitize_text(text))
    return docs.withColumns({name: encoded[name] for name in output_types})


def decode_ids(df: DataFrame, vocabulary: "Vocabulary", ids: str = "ids") -> DataFrame:
    """Add or overwrite ``decoded`` with the text of each row's tokens, including special tokens.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    prepare_workers(df.sparkSession)
    vocab_bc = df.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            (vocab_bc.value.decode(x.values.to_numpy()) for x in id_lists), pa.string()
        )

    return df.withColumn("decoded", decode(coalesce(array_compact(ids), F.array())))


def sufficient_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Return an upper bound on the trailing bytes of a word that further input can retokenize.

    Walks the merges in order, tracking the boundary of the stable prefix, which starts at the end
    of the input. Merging ``left`` and ``right`` moves it back past ``left`` only if ``right`` can
    directly follow it. The token after the boundary is then ``left`` or the merged token.
    """
    lookahead = Counter()
    for left, right in merges:
        lookahead[left + right] = lookahead[left] = max(
            lookahead[left], len(left) + lookahead[right]
        )
    return max(lookahead.values(), default=0)


class Vocabulary:
    """The tokens, merges and special tokens of a byte-level BPE tokenizer."""

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        specials: dict[str, int],
    ):
        defined = {bytes([byte]) for byte in range(256)}
        for left, right in merges:
            if left not in defined or right not in defined or left + right in defined:
                raise ValueError(
                    "Each merge must make a new token of two that were made before."
                )
            defined.add(left + right)
        self.lookahead = sufficient_lookahead(merges)
        self.window = 2 * (self.lookahead + max(map(len, defined)))
        # The split pattern looks two characters ahead, and a special token may be incomplete.
        self.split_lookahead = 2 + max(map(len, specials), default=0)
        self.spellings = {
            token_id: token_bytes for token_bytes, token_id in ids.items()
        }
        self.spellings |= {
            token_id: special.encode() for special, token_id in specials.items()
        }
        self._byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._merged = [ids[left + right] for left, right in merges]
        self._specials = specials
        longest_first = sorted(specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._piece_pattern = re.compile(_piece_pattern())
        self._remembered: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: Path | str) -> "Vocabulary":
        """Load a tokenizers ``.json`` file, rejecting anything other than plain byte-level BPE."""
        spec = json.loads(Path(path).read_bytes())
        model = spec["model"]
        splitter = spec["pre_tokenizer"] or {}
        added = spec["added_tokens"]
        options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], splitter.get("type"), spec["normalizer"])
            != ("BPE", "ByteLevel", None)
            or splitter["add_prefix_space"]
            or not splitter.get("use_regex", True)
            or any(map(model.get, options))
            or any(
                token[flag]
                for token in added
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(
                f"{Path(path).name} is not a plain byte-level BPE tokenizer"
            )

        def to_bytes(token: str) -> bytes:
            return token.translate(_BYTE_OF_CHARACTER).encode("latin-1")

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {to_bytes(token): token_id for token, token_id in model["vocab"].items()},
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            {token["content"]: token["id"] for token in added},
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text to token ids, feeding the streaming encoder one chunk at a time."""
        encoder = StreamingEncoder(self)
        starts = range(0, len(text), CHUNK)
        chunks = (encoder.feed(text[i : i + CHUNK], i == starts[-1]) for i in starts)
        return np.frombuffer(b"".join(chunks), _ID_TYPE)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, feeding the streaming decoder one chunk at a time."""
        decoder = StreamingDecoder(self)
        starts = range(0, len(ids), CHUNK)
        chunks = (
            decoder.feed(ids[i : i + CHUNK].tolist(), i == starts[-1]) for i in starts
        )
        return "".join(chunks)

    def split(self, text: str) -> list[str]:
        """Pre-tokenize text into special tokens, words, numbers, symbols and whitespace.

        Merges never cross the boundaries between these pieces.
        """
        pieces = []
        for i, part in enumerate(self._special_pattern.split(text)):
            pieces += [part] if i % 2 else self._piece_pattern.findall(part)
        return pieces

    def encode_pieces(self, pieces: Iterable[str]) -> array:
        """Encode complete pieces, using a bounded cache for short ones."""
        get_cached = self._remembered.get
        return array(
            _ID_TYPE, b"".join([get_cached(p) or self._encode_new(p) for p in pieces])
        )

    def settle(self, data: bytes, is_complete: bool) -> tuple[list[int], bytes]:
        """Return the token ids of a piece's stable prefix and the remaining unencoded bytes."""
        ids, start = [], 0
        while len(data) - start > self.window:
            stable_end = start + self.window - self.lookahead
            for token_id in self._merge(data[start : start + self.window]):
                if start + len(self.spellings[token_id]) > stable_end:
                    break
                ids.append(token_id)
                start += len(self.spellings[token_id])
        return (
            (ids + self._merge(data[start:]), b"")
            if is_complete
            else (ids, data[start:])
        )

    def _encode_new(self, piece: str) -> bytes:
        special_id = self._specials.get(piece)
        ids = (
            self.settle(piece.encode(), True)[0] if special_id is None else [special_id]
        )
        packed = array(_ID_TYPE, ids).tobytes()
        if len(self._remembered) >= _MAX_CACHED_PIECES:
            self._remembered.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self._remembered[piece] = packed
        return packed

    def _merge(self, data: bytes) -> list[int]:
        """Apply BPE to at most one window by repeatedly merging the leftmost lowest-rank pair."""
        ids = [self._byte_ids[byte] for byte in data]
        get_rank = self._ranks.get
        ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(ids)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            i = ranks.index(min_rank)
            ids[i] = merged_id = self._merged[min_rank]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get_rank((ids[i - 1], merged_id), _NO_MERGE)
            if i < len(ranks):
                ranks[i] = get_rank((merged_id, ids[i + 1]), _NO_MERGE)
        return ids


class StreamingEncoder:
    """Encodes one text incrementally, emitting each token as soon as it is known to be stable.

    The only state is two buffers: ``pending`` holds characters whose piece boundaries may still
    change, and ``unsettled`` holds earlier, not yet encoded bytes of the first pending piece.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self.pending = ""
        self.unsettled = b""

    def feed(self, chunk: str, is_last: bool = False) -> array:
        """Consume the next chunk and return the token ids that have become stable."""
        vocabulary, ids = self._vocabulary, []
        pieces = vocabulary.split(self.pending + chunk)
        tail = ""
        while pieces and not is_last and len(tail) < vocabulary.split_lookahead:
            tail = pieces.pop() + tail
        if pieces and self.unsettled:
            ids, self.unsettled = vocabulary.settle(
                self.unsettled + pieces.pop(0).encode(), True
            )
        stable_ids = array(_ID_TYPE, ids) + vocabulary.encode_pieces(pieces)
        # Keep two stable characters of a long run buffered so that the next split continues it.
        cutoff = len(tail) - vocabulary.split_lookahead - 2
        if cutoff > vocabulary.window:
            ids, self.unsettled = vocabulary.settle(
                self.unsettled + tail[:cutoff].encode(), False
            )
            stable_ids.extend(ids)
            tail = tail[cutoff:]
        self.pending = tail
        return stable_ids


class StreamingDecoder:
    """Decodes token ids incrementally, buffering at most one incomplete UTF-8 character."""

    def __init__(self, vocabulary: Vocabulary):
        self._spelling = vocabulary.spellings.get
        self._characters = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: Iterable[int], is_last: bool = False) -> str:
        """Consume the next token ids and return the characters that they complete."""
        return self._characters.decode(
            b"".join(filter(None, map(self._spelling, ids))), is_last
        )


@cache
def _piece_pattern() -> str:
    """Build the byte-level pre-tokenization regex with the tokenizers library's character classes.

    Regex engines follow different Unicode versions, so the classes are derived from the library.
    """
    characters = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))

    def build_run_pattern(excluded: str) -> str:
        members = normalizers.Replace(Regex(f"{excluded}+"), "").normalize_str(
            characters
        )
        codes = np.frombuffer(members.encode("utf-32-le"), "<u4")
        bmp = _to_regex_ranges(codes[codes < 0x10000])
        astral = _to_regex_ranges(codes[codes >= 0x10000])
        # Python scans astral ranges linearly, so use a lookahead to skip them for BMP characters.
        astral_branch = f"|(?=[\U00010000-\U0010ffff])[{astral}]" if astral else ""
        return f"(?:[{bmp}]+{astral_branch})+"

    letters, numbers, spaces = map(build_run_pattern, (r"\P{L}", r"\P{N}", r"\S"))
    symbols = build_run_pattern(r"[\s\p{L}\p{N}]")
    return (
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letters}| ?{numbers}| ?{symbols}"
        rf"|{spaces}(?={spaces}|\Z)|{spaces}"
    )


def _to_regex_ranges(code_points: np.ndarray) -> str:
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs if len(run))
