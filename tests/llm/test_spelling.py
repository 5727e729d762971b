import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from resultframe.llm import spelling
from resultframe.llm.spelling import group_spellings
from resultframe.llm.variable_grams import (
    GramDictionary,
    max_affected_grams,
    to_code_point_matrix,
    merge_posting_lists,
)
from tests.support.tables import assert_same_rows


def is_within_one_edit(word, other):
    word, other = sorted([word, other], key=len)
    if len(other) - len(word) > 1:
        return False
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(word, other)) if a != b), len(word)
    )
    return (
        word[prefix_length + (len(word) == len(other)) :] == other[prefix_length + 1 :]
    )


def brute_force_corrections(occurrences, min_length=7, min_count=2, ratio=10):
    counts = {
        w: n
        for w, n in Counter(occurrences).items()
        if len(w or "") >= min_length and n >= min_count
    }
    neighbors = {word: [] for word in counts}
    corrections = {}
    for word, other in combinations(counts, 2):
        if is_within_one_edit(word, other):
            neighbors[word].append(other)
            neighbors[other].append(word)
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=word,
        )
        corrections[word] = best if counts[best] >= ratio * counts[word] else None

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return [
        dict(
            word=w,
            form=form,
            root=find_root(w),
            n=counts[w],
            n_near=len(neighbors[w]),
            form_n=counts.get(form),
        )
        for w, form in corrections.items()
    ]


def make_words_df(spark, words):
    conflicting_columns = {
        name: lit("extra") for name in ("n", "form", "size", "shard", "start", "a.b")
    }
    return spark.createDataFrame(
        pa.table({"word": pa.array(words, pa.string())})
    ).withColumns(conflicting_columns)


def generate_similar_words():
    rng = random.Random(2)
    words = [
        "".join(rng.choices("ab\x00é😀", [8, 8, 1, 1, 1], k=rng.randint(1, 9)))
        for _ in range(900)
    ]
    long_word = "".join(rng.choices("abc", k=3_000))
    words += [
        None,
        "",
        long_word,
        long_word[1:],
        long_word + "a",
        long_word[:900] + "x" + long_word[901:],
    ]
    return [word for word in words for _ in range(rng.choice([1, 1, 2, 3, 9, 40]))]


def test_group_spellings_matches_brute_force_on_similar_words(spark):
    result_df = group_spellings(
        make_words_df(spark, generate_similar_words()), min_length=4
    )
    assert_same_rows(
        result_df, brute_force_corrections(generate_similar_words(), min_length=4)
    )


def test_corrections_resolve_to_root_and_break_ties_lexicographically(spark):
    chain = [word for step in range(10) for word in ["spelling" + "s" * step] * 2**step]
    result_df = group_spellings(
        make_words_df(spark, [*chain, "aaaaaab", *["aaaaaaé", "aaaaaaz"] * 2]),
        min_count=1,
        ratio=2,
    )
    roots = {row.word: row.root for row in result_df.collect()}
    assert {roots[word] for word in chain} == {chain[-1]} and roots[
        "aaaaaab"
    ] == "aaaaaaz"


def test_common_prefix_does_not_skew_shards(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SHARD_WORDS", 50)
    words_df = make_words_df(
        spark,
        ["internationali" + "".join(suffix) for suffix in product("abcdef", repeat=4)],
    )
    shard_sizes = [
        row["count"]
        for row in spelling._assign_shards(words_df).groupBy("shard").count().collect()
    ]
    assert max(shard_sizes) <= 50 and sum(shard_sizes) <= 12 * 6**4


def test_frequent_grams_are_extended_and_bounds_prune_most_pairs(spark):
    rng = random.Random(4)
    words = sorted(
        {"un" + "".join(rng.choices("abcdefghijkl", k=4)) + "tion" for _ in range(400)}
    )
    dictionary = GramDictionary(make_words_df(spark, words))
    assert {"ti", "tio"} <= set(dictionary.frequent) and "ab" not in dictionary.frequent

    grams, lengths = dictionary.decompose(
        to_code_point_matrix([*words, "mpqrsuvwxy"], 11)
    )
    zeros = np.zeros(len(grams), int)
    bounds = max_affected_grams(lengths, zeros, zeros + 10)
    assert set(lengths.flat) == {2, 3, 4} and bounds[-1] == 2 < bounds[0]
    candidates = set(zip(*merge_posting_lists(grams, bounds, zeros > 0, zeros)))
    pairs = list(combinations(range(len(words)), 2))
    assert {
        (a, b) for a, b in pairs if is_within_one_edit(words[a], words[b])
    } <= candidates
    assert len(candidates) < len(pairs) / 4
