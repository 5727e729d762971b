import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from resultframe.llm import collocations
from resultframe.llm.collocations import min_split_score
from resultframe.llm.pair_tiles import count_pairs_in_tiles


def generate_ngrams(words, max_size):
    return (
        words[i : i + size]
        for size in range(1, max_size + 1)
        for i in range(len(words) - size + 1)
    )


def brute_force_collocations(
    rows, per_language=2000, min_count=100, max_words=5, nested_percent=100
):
    counts_by_lang, results = defaultdict(Counter), []
    for row in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (row["text"] or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            counts_by_lang["und" if row["lang"] is None else row["lang"]].update(
                generate_ngrams(words, max_words)
            )
    for lang, freq in counts_by_lang.items():
        n = sum(count for words, count in freq.items() if len(words) == 1)
        candidates = {
            words
            for words, count in freq.items()
            if len(words) > 1 and count >= min_count
        }
        nested_pairs = (
            (subphrase, phrase)
            for phrase in candidates
            for subphrase in generate_ngrams(phrase, len(phrase) - 1)
        )
        scored = []
        for words in candidates - {
            subphrase
            for subphrase, phrase in nested_pairs
            if 100 * freq[phrase] >= nested_percent * freq[subphrase]
        }:
            split_counts = [
                (freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
            ]
            splits = [
                dict(
                    l=left, r=right, n=n, score=1000 * freq[words] * n // (left * right)
                )
                for left, right in split_counts
            ]
            scored.append(
                {
                    "phrase": " ".join(words),
                    "a": freq[words],
                    **min(splits, key=lambda split: split["score"]),
                }
            )
        scored.sort(key=lambda row: (-row["score"], -row["a"], row["phrase"].encode()))
        results += [
            {"lang": lang, "rank": rank, **row}
            for rank, row in enumerate(scored[:per_language], 1)
        ]
    return results


ids = st.integers(1, 9) | st.integers(1, 2**33 - 1)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(ids, ids, st.integers(1, 2**40))), st.booleans())
def test_dense_and_sparse_tiles_match_reference_counts(entries, is_weighted):
    left, right, weights = np.array(entries, np.int64).reshape(-1, 3).T
    expected = Counter()
    for a, b, weight in entries:
        expected[a, b] += weight if is_weighted else 1
    actual = count_pairs_in_tiles(
        left, right, weights if is_weighted else None, tile_bits=2
    )
    assert sorted(zip(*actual)) == sorted((*pair, n) for pair, n in expected.items())


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    a = 10**12 - 1
    n = 10**14
    left = 10**13
    right = 10**13
    counts_df = spark.sql(
        f"SELECT {a} AS a, {n} AS n, array({left}, {a}) AS heads, array({a}, {right}) AS tails"
    )
    assert (
        counts_df.select(min_split_score(*counts_df)["score"]).first()[0]
        == 1000 * a * n // (left * right)
        == 999
    )


def test_long_text_is_tokenized_in_bounded_slices_without_splitting_segments(
    monkeypatch,
):
    monkeypatch.setattr(collocations, "_SLICE_BYTES", 200)
    rng = random.Random(6)
    texts = [
        bytes(rng.choices(b"aab\xff  \t.\n", k=size))
        for size in (9, 20_000, 1, 199, 200, 3_000)
    ]
    languages = [b"en", b"de"] * 3
    actual, slice_sizes = [], []
    for keys, indices in collocations._tokenize_words(
        [pa.record_batch({"lang": languages, "text": texts})]
    ):
        vocabulary = keys.to_pylist()
        actual += [
            [vocabulary[i] for i in run]
            for is_word, run in groupby(indices, lambda i: i >= 0)
            if is_word
        ]
        slice_sizes.append(len(indices))
    segments = [
        (segment.split(), lang)
        for text, lang in zip(texts, languages)
        for segment in re.split(rb"[.\n]", text)
    ]
    assert actual == [
        [word + b" " + lang for word in words] for words, lang in segments if words
    ]
    assert max(slice_sizes) < 200
