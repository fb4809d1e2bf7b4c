"""Word shingling and MinHash signatures for tensored LSH banding.

Standard banding computes ``rows`` minhashes per hash table. Tensoring computes a few half keys of
``rows / 2`` minhashes and uses each pair of them as a table key, so the number of minhashes grows
only with the square root of the number of tables (Andoni and Indyk, "Near-Optimal Hashing
Algorithms", 2006).
"""

import math
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starmart.llm.texts import split_words

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TensoredBanding:
    """LSH banding configuration with ``halves`` half keys of ``hashes_per_half`` minhashes each."""

    halves: int
    hashes_per_half: int

    @classmethod
    def for_threshold(
        cls, similarity: float, miss_rate: float = 1e-4, hashes_per_half: int = 4
    ) -> "TensoredBanding":
        """Return the banding with the fewest half keys that meets ``miss_rate`` at ``similarity``.

        A higher ``hashes_per_half`` requires more hash tables but yields fewer false positives.
        """
        if not (0 < similarity <= 1 and miss_rate > 0):
            raise ValueError(
                "The similarity must lie in (0, 1] and the miss rate above 0."
            )
        bandings = (cls(halves, hashes_per_half) for halves in count(2))
        return next(
            banding
            for banding in bandings
            if banding.miss_rate(similarity) <= miss_rate
        )

    @property
    def tables(self) -> int:
        """The number of hash tables, which is also the number of bucket keys per set."""
        return math.comb(self.halves, 2)

    def miss_rate(self, similarity: float) -> float:
        """Return the false negative rate: the probability that fewer than two half keys match."""
        p_match = similarity**self.hashes_per_half
        return (1 - p_match) ** self.halves + self.halves * p_match * (1 - p_match) ** (
            self.halves - 1
        )

    def half_keys(self, hash_sets: list[np.ndarray]) -> list[np.ndarray]:
        """Compute the half keys for each set of shingle hashes. Empty sets have no keys."""
        sizes = np.array([len(hashes) for hashes in hash_sets])
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        shingles = (np.concatenate(hash_sets) >> np.uint64(32)).astype(np.uint32)
        keys = np.zeros((self.halves, len(starts)), np.uint64)
        permuted = np.empty_like(shingles)
        for hash_index in range(self.halves * self.hashes_per_half):
            mask, factor = np.frombuffer(
                xxhash.xxh3_64_digest(b"", seed=hash_index), "<u4"
            )
            np.multiply(np.bitwise_xor(shingles, mask, permuted), factor | 1, permuted)
            half_index = hash_index // self.hashes_per_half
            keys[half_index] = _mix_hash(
                keys[half_index] + np.minimum.reduceat(permuted, starts)
            )
        rows = iter(keys.T.astype(np.int64, order="C"))
        return [next(rows) if size else np.empty(0, np.int64) for size in sizes]


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct lowercase word shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_words`` words yields a single shingle of all its words. A text
    with no words yields an empty set.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes, counts = words.hashes(), words.counts()
    shingles = hashes.copy()
    for offset in range(1, shingle_words):
        is_same_text = words.owners[:-offset] == words.owners[offset:]
        extended = _mix_hash(_mix_hash(shingles[:-offset]) + hashes[offset:])
        np.copyto(shingles[:-offset], extended, where=is_same_text)
    hash_sets = []
    for start, stop in pairwise([0, *np.cumsum(counts)]):
        ordered = np.sort(
            shingles[start:stop][: max(1, stop - start - shingle_words + 1)]
        )
        hash_sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return hash_sets


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _MULTIPLIER
    return (values ^ (values >> np.uint64(32))) * _MULTIPLIER
