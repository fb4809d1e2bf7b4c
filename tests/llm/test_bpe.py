"""Test the streaming BPE encoder and decoder against the tokenizers library."""

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import bpe, queries
from starmart.llm.tokenizer_files import tokenizer_path
from starmart.operators.frames import create_local_df
from tests.oracle import assert_same_rows

# Synthetic fragments that exercise the pre-tokenization and merge rules.
FRAGMENTS = [
    *" \n\t'sltrevmd1.-é日🙂\xa0",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|end",
    "the",
    "ing",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_path(queries.ENCODING_TOKENIZER)))


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.from_file(tokenizer_path(queries.ENCODING_TOKENIZER))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encode_in_chunks(
    vocabulary: bpe.Vocabulary, text: str, chunk_size: int
) -> tuple[list[int], int]:
    """Encode text in chunks and return the token IDs and the peak state size between chunks."""
    encoder = bpe.StreamingEncoder(vocabulary)
    ids = []
    max_state_size = 0
    for start in range(0, len(text), chunk_size):
        ids += encoder.feed(text[start : start + chunk_size])
        max_state_size = max(
            max_state_size, len(encoder.pending) + len(encoder.unsettled)
        )
    return ids + list(encoder.feed("", is_last=True)), max_state_size


def test_document_round_trip_matches_library(spark, library, corpus_dir, records):
    expected = []
    for record in records:
        ids = library.encode(record["text"] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        digests = sha256(",".join(map(str, ids))), sha256(decoded)
        expected.append((record["doc_id"], len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, corpus_dir), expected)


@pytest.mark.parametrize("chunk", [1, 2, 7, 64])
def test_encoding_is_independent_of_chunk_size(library, vocabulary, chunk):
    rng = random.Random(chunk)
    for _ in range(300):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 60)))
        assert encode_in_chunks(vocabulary, text, chunk)[0] == library.encode(text).ids


@pytest.mark.parametrize(
    "alphabet", ["a", "ethniosar", "0123456789", " ", " \n", "-='<|", "日本é"]
)
def test_encoder_state_is_bounded_for_very_long_words(library, vocabulary, alphabet):
    run = "".join(random.Random(5).choices(alphabet, k=9000))
    text = f"it's {run}s{run}<|endoftext|>{run}"
    ids, max_state_size = encode_in_chunks(vocabulary, text, 37)
    assert ids == library.encode(text).ids
    assert max_state_size <= 2 * vocabulary.window + vocabulary.split_lookahead + 2


def test_pre_tokenization_matches_library_across_unicode(library, vocabulary):
    code_points = (
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        0x10FFFF,
    )
    text = "".join(f"a{chr(code_point)}1" for code_point in code_points)
    expected = [
        end - start for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert [len(piece) for piece in vocabulary.split(text)] == expected


def test_lookahead_covers_chained_merges():
    # Each merge overlaps the left token of the previous one, so the last letter decides every pair.
    letters = [bytes([byte]) for byte in b"abcdefghijklmnopqrstuvwxyz"]
    merges = list(zip(letters, letters[1:]))[::-1]
    tokens = [bytes([byte]) for byte in range(256)] + [
        left + right for left, right in merges
    ]
    chained_vocab = bpe.Vocabulary(
        {token: n for n, token in enumerate(tokens)}, merges, {}
    )
    assert chained_vocab.lookahead == 25
    alphabet = b"".join(letters).decode()
    words = [
        alphabet[:length] for length in random.Random(1).choices(range(20, 27), k=60)
    ]
    expected = [token for word in words for token in chained_vocab.encode(word)]
    assert encode_in_chunks(chained_vocab, "".join(words), 5)[0] == expected


def test_streaming_decode_of_arbitrary_ids_matches_library(library, vocabulary):
    rng = np.random.default_rng(2)
    for _ in range(500):
        ids = rng.choice([*range(90, 260), 8582, 50256, 60000], 12).tolist()
        decoder = bpe.StreamingDecoder(vocabulary)
        text = "".join(decoder.feed([token]) for token in ids) + decoder.feed(
            [], is_last=True
        )
        assert text == library.decode(ids, skip_special_tokens=False)


def test_decodes_token_id_column(spark, library, vocabulary):
    id_lists = [library.encode("naïve 🙂").ids, None, [], [None, 64, -1], [8582]]
    decoded_df = bpe.decode_ids(
        create_local_df(spark, zip(id_lists), "ids array<int>"), vocabulary
    )
    assert [row["decoded"] for row in decoded_df.collect()] == [
        "naïve 🙂",
        "",
        "",
        "a",
        "�",
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Vocabulary.from_file(tokenizer_path("word_bpe_49k.json"))
