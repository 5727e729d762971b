"""A variable-length gram index for finding words within edit distance 1.

Based on Li, Wang and Yang, "VGRAM" (VLDB 2007). A two-character gram starts at every position of a padded word and is
extended by one character while the dictionary lists it as frequent. A gram thus depends only on its own characters,
and an edit affects only the grams that cover its position. A word's bound is the maximum number of grams covering one
position: any word one edit away is missing from at most that many of its posting lists.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, explode, left, lit, regexp_extract_all

from resultframe.llm.batches import find_run_bounds

SHORTEST, LONGEST = 2, 4
# A gram is frequent if it occurs at more than 1/N of all positions, so fewer than N grams of each length qualify.
FREQUENT_GRAM_DIVISOR = 64
_PAD = "\x00"
_BEFORE = SHORTEST - 1
_AFTER = LONGEST - 1
# An odd number greater than every code point.
_GRAM_RADIX = 0x110001


class GramDictionary:
    """The grams too frequent to be selective, built from a materialized table of distinct ``word`` values."""

    def __init__(self, words: DataFrame):
        padded = words.select(
            concat(lit(_PAD * _BEFORE), "word", lit(_PAD * _AFTER)).alias("word")
        )
        overlapping_grams = regexp_extract_all(
            "word", lit(f"(?s)(?=(.{{{LONGEST - 1}}}).)"), 1
        )
        counts = (
            padded.select(explode(overlapping_grams).alias("gram"))
            .groupBy("gram")
            .count()
        )
        prefixes = array(
            *(left("gram", lit(length)) for length in range(SHORTEST, LONGEST))
        )
        totals = (
            counts.select(explode(prefixes).alias("gram"), "count")
            .groupBy("gram")
            .sum("count")
        )
        n_positions = words.agg(F.sum(F.length("word") + _BEFORE)).first()[0] or 0
        self.frequent = sorted(
            gram
            for gram, _ in totals.filter(
                totals[1] * FREQUENT_GRAM_DIVISOR > n_positions
            ).collect()
        )
        self._codes = {
            length: np.array(
                [_encode_gram(gram) for gram in self.frequent if len(gram) == length],
                np.int64,
            )
            for length in range(SHORTEST, LONGEST)
        }

    def decompose(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the integer encoding and length of the gram at each position in each row of ``code_points``.

        Encodings of maximum-length grams may collide, which can only add false-positive candidates.
        """
        padded = np.pad(code_points.astype(np.int64), ((0, 0), (_BEFORE, _AFTER)))
        n_positions = code_points.shape[1] + _BEFORE
        grams = padded[:, :n_positions]
        lengths = np.ones((len(code_points), n_positions), np.int8)
        extend_mask = np.ones(lengths.shape, bool)
        for length in range(1, LONGEST):
            if length >= SHORTEST:
                extend_mask[extend_mask] = np.isin(
                    grams[extend_mask], self._codes[length]
                )
            grams = np.where(
                extend_mask,
                grams * _GRAM_RADIX + padded[:, length : length + n_positions],
                grams,
            )
            lengths += extend_mask
        return grams, lengths


def to_code_point_matrix(words: Sequence[str], width: int) -> np.ndarray:
    """Return one row of code points per word, padded to ``width``."""
    return np.array(words, f"<U{width}").view(np.uint32).reshape(-1, width)


def max_affected_grams(
    lengths: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Given each word's gram lengths, return the maximum number of grams affected by one edit in [start, end)."""
    coverage = np.zeros_like(lengths)
    for offset in range(min(LONGEST, lengths.shape[1])):
        coverage[:, offset:] += lengths[:, : lengths.shape[1] - offset] > offset
    positions = np.arange(lengths.shape[1]) - _BEFORE
    return (
        coverage * ((starts[:, None] <= positions) & (positions < ends[:, None]))
    ).max(axis=1)


def merge_posting_lists(
    grams: np.ndarray, bounds: np.ndarray, is_longer: np.ndarray, shard: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return same-shard (word, candidate) pairs where the candidate misses at most ``bounds[word]`` posting lists.

    All words have the same length, or one extra character if ``is_longer``. They must be sorted by shard with the
    longer words last, and a word is paired only with later ones. Posting lists are bitsets, so each operation merges
    64 words at once.
    """
    n_words = len(grams)
    n_positions = grams.shape[1] - 1
    probe_ids = np.flatnonzero(~is_longer)
    longer_ids = np.flatnonzero(is_longer)
    # Grams after the inserted character are shifted right by one position in the longer word.
    word_ids = np.append(np.arange(n_words), longer_ids)
    indexed_grams = np.concatenate([grams[:, :-1], grams[longer_ids, 1:]])
    shard_bounds = find_run_bounds(shard)
    shard_ends = np.repeat(shard_bounds[1:], np.diff(shard_bounds))

    # within_misses[k] holds the words missing from at most k of the posting lists merged so far.
    later_mask = _prefix_bitmasks(shard_ends[probe_ids], n_words) & ~_prefix_bitmasks(
        probe_ids + 1, n_words
    )
    within_misses = [later_mask.copy() for _ in range(bounds.max() + 1)]
    for position in range(n_positions):
        distinct_grams, list_ids = np.unique(
            indexed_grams[:, position], return_inverse=True
        )
        if len(distinct_grams) > 1:
            posting_lists = np.zeros(
                (len(distinct_grams), later_mask.shape[1]), np.uint64
            )
            np.bitwise_or.at(
                posting_lists,
                (list_ids, word_ids >> 6),
                np.uint64(1) << (word_ids & 63).astype(np.uint64),
            )
            present = posting_lists[list_ids[probe_ids]]
            for k in reversed(range(len(within_misses))):
                within_misses[k] &= present
                if k:
                    within_misses[k] |= within_misses[k - 1]
    rows, candidate_ids = _find_set_bits(
        np.stack(within_misses)[bounds[probe_ids], np.arange(len(probe_ids))]
    )
    return probe_ids[rows], candidate_ids


def find_edit_positions(
    words: np.ndarray, candidates: np.ndarray, is_longer: np.ndarray
) -> np.ndarray:
    """Return the first mismatch position for each pair of ``to_code_point_matrix`` rows one edit apart, else -1."""
    differs = words != candidates
    differs[:, -1] = is_longer
    first_mismatch = differs.argmax(axis=1)
    suffix_differs = np.where(
        is_longer[:, None], words[:, :-1] != candidates[:, 1:], differs[:, 1:]
    )
    has_more_edits = (
        suffix_differs & (np.arange(suffix_differs.shape[1]) >= first_mismatch[:, None])
    ).any(axis=1)
    return np.where(has_more_edits, -1, first_mismatch)


def _encode_gram(gram: str) -> int:
    return sum(
        ord(char) * _GRAM_RADIX**position
        for position, char in enumerate(reversed(gram))
    )


def _prefix_bitmasks(counts: np.ndarray, n_bits: int) -> np.ndarray:
    masks = np.array([2**n - 1 for n in range(65)], np.uint64)
    return masks[(counts[:, None] - np.arange(0, n_bits, 64)).clip(0, 64)]


def _find_set_bits(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows, columns = bitsets.nonzero()
    bit_indices = np.flatnonzero(
        np.unpackbits(
            bitsets[rows, columns].astype("<u8").view(np.uint8), bitorder="little"
        )
    )
    return rows[bit_indices >> 6], columns[bit_indices >> 6] * 64 + (bit_indices & 63)
