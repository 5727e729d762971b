"""Word shingling, b-bit MinHash signatures, and multi-index hash keys for finding similar signatures.

Based on Li and König, "b-Bit minwise hashing" (2010), and Norouzi, Punjani and Fleet, "Fast search in Hamming space
with multi-index hashing" (2012). The distance between two signatures is the Hamming distance over their b-bit values.
"""

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from resultframe.llm.batches import (
    lengths_to_offsets,
    strings_to_buffers,
    ranges,
    mix_hash64,
)


@dataclass(frozen=True)
class SignatureIndex:
    """Multi-index hashing scheme for signatures of ``n_chunks`` chunks, each with ``chunk_size`` ``bits``-bit values.

    Two signatures within ``max_distance`` have at least one chunk with at most ``chunk_errors`` mismatches. Each chunk
    is indexed once per combination of that many omitted values, so such signatures always share a key.
    """

    n_chunks: int = 20
    chunk_size: int = 5
    chunk_errors: int = 1
    bits: int = 16
    seed: int = 0

    def __post_init__(self):
        if not (
            self.n_chunks > 0
            and 0 <= self.chunk_errors < self.chunk_size
            and 1 <= self.bits <= 16
        ):
            raise ValueError(
                "a signature needs chunks that are longer than their errors, and 1 to 16 bits per value"
            )

    @property
    def n_values(self) -> int:
        return self.n_chunks * self.chunk_size

    @property
    def max_distance(self) -> int:
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity have signatures beyond ``max_distance``."""
        n = self.n_values
        p_diff = (1 - similarity) * (1 - 2**-self.bits)
        return sum(
            math.comb(n, d) * p_diff**d * (1 - p_diff) ** (n - d)
            for d in range(self.max_distance + 1, n + 1)
        )

    def sign(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one MinHash signature row per set of shingle hashes. An empty set's signature is meaningless."""
        rng = np.random.default_rng(self.seed)
        multipliers, increments = rng.integers(
            0, 2**32, (2, self.n_values), dtype=np.uint32
        )
        padded_sets = [
            hashes if len(hashes) else np.zeros(1, np.uint64) for hashes in shingle_sets
        ]
        shingles = np.concatenate(padded_sets).astype(np.uint32)
        starts = lengths_to_offsets(list(map(len, padded_sets)))[:-1]
        min_hashes = np.empty((self.n_values, len(shingle_sets)), np.uint32)
        permuted = np.empty_like(shingles)
        for row, multiplier, increment in zip(min_hashes, multipliers | 1, increments):
            np.multiply(shingles, multiplier, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, starts, out=row)
        return (mix_hash64(min_hashes.T.astype(np.uint64)) >> (64 - self.bits)).astype(
            "<u2", order="C"
        )

    def parse(self, signatures: pa.Array) -> np.ndarray:
        return strings_to_buffers(signatures)[0].view("<u2").reshape(-1, self.n_values)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of index keys per signature."""
        subsets = np.array(
            list(
                combinations(
                    range(self.chunk_size), self.chunk_size - self.chunk_errors
                )
            )
        )
        positions = np.concatenate(
            [subsets + chunk * self.chunk_size for chunk in range(self.n_chunks)]
        )
        keys = mix_hash64(np.arange(1, len(positions) + 1, dtype=np.uint64))
        for column in positions.T:
            keys = mix_hash64(keys + signatures[:, column])
        return keys.view(np.int64)

    def near(self, signatures: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of a tile's signature pairs within ``max_distance``, computed in row batches."""
        values = np.ascontiguousarray(signatures.T)
        batch_size = max(1, 2**20 // signatures.size)
        count_dtype = np.min_scalar_type(self.n_values)
        is_near = np.empty((len(signatures),) * 2, bool)
        for start in range(0, len(signatures), batch_size):
            mismatches = (
                values[:, start : start + batch_size, None] != values[:, None, :]
            )
            is_near[start : start + batch_size] = (
                np.add.reduce(mismatches.view(np.uint8), 0, count_dtype)
                <= self.max_distance
            )
        return is_near


def compute_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``n_words``-word shingles, with A-Z lowercased.

    A text with fewer words yields a single shingle of all its words, and a text with no words yields none.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = token_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[
        words.indices.to_numpy()
    ]
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = hashes[words.indices.to_numpy()[is_word]]
    word_counts = np.diff(
        lengths_to_offsets(is_word)[
            lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        ]
    )

    offsets = lengths_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, n_words), 0)
    )
    padded = np.zeros(offsets[-1] + n_words, np.uint64)
    padded[ranges(offsets[:-1], word_counts)] = hashes
    shingles = np.zeros(offsets[-1], np.uint64)
    for position in range(n_words):
        shingles = mix_hash64(shingles + padded[position : position + offsets[-1]])
    return [
        _unique_values(shingles[start : max(start, end - n_words + 1)])
        for start, end in pairwise(offsets.tolist())
    ]


def _unique_values(values: np.ndarray) -> np.ndarray:
    values, is_first = np.sort(values), np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
