"""Brute-force reference implementations and helpers shared across tests."""

import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from pathlib import Path

from tokenizers import Tokenizer


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path(name)))


@cache
def token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]


def crc32(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def build_shingles(text: str | None, n_words: int) -> frozenset:
    lowercase_words = words((text or "").encode().lower().decode())
    starts = range(max(len(lowercase_words) - n_words + 1, bool(lowercase_words)))
    return frozenset(
        tuple(lowercase_words[start : start + n_words]) for start in starts
    )


def find_connected_components(shingle_sets: list[frozenset]) -> list[int]:
    """Return a component label for each set, linking sets whose Jaccard similarity is at least 0.8."""
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    overlap_counts = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    labels = list(range(len(shingle_sets)))
    for (a, b), n_shared in overlap_counts.items():
        if labels[a] != labels[b] and 100 * n_shared >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            old_label, new_label = labels[b], labels[a]
            labels = [new_label if label == old_label else label for label in labels]
    return labels


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def is_single_jvm_stage(df) -> bool:
    return not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(df))
