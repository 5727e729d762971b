"""Collocation mining: find phrases whose words co-occur far more often than expected by chance. Counts are exact.

1. Count words, assign rank-based ids to the frequent ones, and encode the texts as id sequences.
2. Count adjacent id pairs in tiles (see ``pair_tiles``) and assign rank-based ids to the frequent pairs.
3. Re-encode the sequences with the id of the pair starting at each position. Two adjacent ids now represent a
   trigram, and the step repeats. Sequences shrink on each pass, since a frequent n-gram has only frequent sub-grams.
"""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    xxhash64,
)

from resultframe.llm.batches import (
    Batches,
    lengths_to_offsets,
    strings_to_buffers,
    iter_text_chunks,
    buffers_to_strings,
)
from resultframe.llm.pair_tiles import (
    IDS_PER_CHUNK,
    find_frequent_pairs,
    iter_id_chunks,
    encode_pair_keys,
    find_pair_positions,
)
from resultframe.llm.ranked_ids import RankedIds, EncodedKeyChunks
from resultframe.llm.rows import saved
from resultframe.operators.joins import with_auto_join_hint
from resultframe.session import task_count

UNKNOWN_LANGUAGE = "und"
# Word delimiters and segment delimiters. The latter also end a word, and a phrase never crosses them.
WORD_ENDS = b" \t"
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
SCORE_SCALE = 1000
_SLICE_BYTES = 6 * 2**20


def top_collocations(
    docs: DataFrame, per_language: int = 2000, **options: int
) -> DataFrame:
    """Return the top ``score_phrases`` rows per language, with a 1-based ``rank`` by score desc, a desc, phrase."""

    def top_n_per_group(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        ranked = df.withColumn("rank", row_number().over(rank_window))
        return ranked.filter(col("rank") <= per_language)

    scored = score_phrases(docs, **options)
    candidates = top_n_per_group(
        scored, "lang", pmod(xxhash64("phrase"), lit(task_count(docs.sparkSession)))
    )
    return top_n_per_group(candidates, "lang").select(
        "lang", col("rank").cast("long"), *scored.columns[1:]
    )


def score_phrases(
    docs: DataFrame, min_count: int = 100, max_words: int = 5, nested_percent: int = 100
) -> DataFrame:
    """Score each phrase of 2 to ``max_words`` words that occurs at least ``min_count`` times in a ``lang``.

    Returns lang, phrase, a, l, r, n and score, where a is the phrase count (overlaps included), n is the language's
    total word count, and l and r are the counts of the left and right parts of a split. The score is the minimum of
    floor(1000 * a * n / (l * r)) over all splits, with ties going to the first split. A phrase is dropped if a longer
    phrase containing it accounts for at least ``nested_percent`` percent of its occurrences.

    Only A-Z are lowercased, and phrases never cross punctuation or line breaks. Null text is treated as empty and
    null lang as "und". Duplicate rows are all counted, other columns are ignored, and empty input returns no rows.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be at least 1 and max_words at least 2")
    language = coalesce("lang", lit(UNKNOWN_LANGUAGE)).cast("binary").alias("lang")
    texts = docs.filter(col("text") != "").select(language, col("text").cast("binary"))
    counts = saved(
        texts.mapInArrow(_count_words, "key binary, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    lang_totals = saved(counts.groupBy(_language_from_key()).agg(F.sum("n").alias("n")))

    words, *levels = _find_frequent_ngrams(
        texts, saved(counts.filter(col("n") >= min_count)), min_count, max_words
    )
    expanded = _words_to_phrases(words)
    phrase_dfs = []
    for level, next_level in pairwise([*levels, None]):
        expanded = saved(_expand_phrase_pairs(level, expanded))
        phrase_dfs.append(
            expanded
            if next_level is None
            else _drop_nested_phrases(expanded, next_level, nested_percent)
        )
    phrases = reduce(DataFrame.unionByName, phrase_dfs).join(
        with_auto_join_hint(lang_totals), "lang"
    )
    scored = phrases.withColumn(
        "cut", min_split_score(*map(col, ("a", "n", "heads", "tails")))
    )
    return scored.select(
        "lang",
        array_join("words", " ").alias("phrase"),
        "a",
        "cut.l",
        "cut.r",
        "n",
        "cut.score",
    )


def min_split_score(
    a: Column, n: Column, prefix_counts: Column, suffix_counts: Column
) -> Column:
    """Return the minimum (score, k, l, r) over a phrase's split points, given its prefix and suffix counts."""

    def to_decimal(count: Column) -> Column:
        return count.cast("decimal(19,0)")

    def score_split(k: Column) -> Column:
        left = prefix_counts[k - 1]
        right = suffix_counts[k]
        score = call_function(
            "div",
            to_decimal(a) * to_decimal(n) * SCORE_SCALE,
            to_decimal(left) * to_decimal(right),
        )
        return struct(
            score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r")
        )

    return array_min(transform(sequence(lit(1), size(prefix_counts) - 1), score_split))


def _find_frequent_ngrams(
    texts: DataFrame, words: DataFrame, min_count: int, max_words: int
) -> list[DataFrame]:
    """Return the frequent words, then one DataFrame per n-gram length holding id pairs from the previous level."""
    levels = []
    frequent = words
    corpus = texts
    extract_keys = _tokenize_words
    while len(levels) < max_words - 1:
        ranked = RankedIds(frequent)
        if levels and not ranked.n_occurrences:
            break
        levels.append(ranked.table)
        corpus = ranked.rewrite(corpus, extract_keys)
        extract_keys = _extract_pairs
        frequent = saved(find_frequent_pairs(corpus, ranked.n_occurrences, min_count))
    return [*levels, frequent.withColumn("id", lit(None).cast("long"))]


def _words_to_phrases(words: DataFrame) -> DataFrame:
    word = substring_index(col("key").cast("string"), " ", 1)
    count = array("n")
    phrase_cols = array(word).alias("words"), count.alias("heads"), count.alias("tails")
    return saved(words.select("id", _language_from_key(), *phrase_cols))


def _expand_phrase_pairs(pairs: DataFrame, subphrases: DataFrame) -> DataFrame:
    """Expand id pairs into words and prefix/suffix counts by joining to their left and right subphrases."""
    prefixes = subphrases.selectExpr("id AS left", "lang", "words", "heads")
    suffixes = subphrases.selectExpr(
        "id AS right", "element_at(words, -1) AS last", "tails"
    )
    return (
        pairs.join(prefixes.hint("merge"), "left").join(suffixes.hint("merge"), "right")
    ).selectExpr(
        "id",
        "lang",
        "n AS a",
        "array_append(words, last) AS words",
        "array_append(heads, n) AS heads",
        "array_prepend(tails, n) AS tails",
    )


def _drop_nested_phrases(
    phrases: DataFrame, next_level: DataFrame, nested_percent: int
) -> DataFrame:
    """Drop phrases for which one longer phrase accounts for at least ``nested_percent`` percent of occurrences.

    Checking phrases with one more word is enough, because extending them further cannot increase their count.
    """
    subphrases = next_level.select(explode(array("left", "right")).alias("id"), "n")
    nested_counts = subphrases.groupBy("id").agg(F.max("n").alias("n_inside"))
    joined = phrases.join(nested_counts.hint("merge"), "id", "left")
    return joined.filter(
        isnull("n_inside") | (100 * col("n_inside") < nested_percent * col("a"))
    ).drop("n_inside")


def _language_from_key() -> Column:
    return split(col("key").cast("string"), " ", 2)[1].alias("lang")


def _extract_pairs(batches: Batches) -> EncodedKeyChunks:
    for ids in iter_id_chunks(batches, IDS_PER_CHUNK):
        positions = find_pair_positions(ids)
        indices = np.full(len(ids), -1)
        indices[positions] = np.arange(len(positions))
        yield encode_pair_keys(ids[positions], ids[positions + 1]), indices


def _split_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield batches of similar byte size. Long texts are split at segment delimiters, which no phrase crosses."""
    delimiter_pattern = re.compile(b"[%s]" % re.escape(PIECE_ENDS))

    def find_split_offset(data: bytes) -> int | None:
        return (match := delimiter_pattern.search(data)) and match.end()

    for batch in filter(len, batches):
        for rows, chunks, _ in iter_text_chunks(
            batch["text"], _SLICE_BYTES, find_split_offset
        ):
            yield pa.record_batch({"lang": batch["lang"][rows], "text": chunks})


def _tokenize_words(batches: Batches) -> EncodedKeyChunks:
    """Tokenize texts into dictionary-encoded "<word> <lang>" keys, with a -1 separator after each segment."""
    for batch in _split_text_batches(batches):
        data, text_offsets = strings_to_buffers(batch["text"])
        lowered = data.tobytes().lower()
        in_word = ~_byte_membership_mask(lowered, WORD_ENDS + PIECE_ENDS)
        continues = np.concatenate([[False], in_word[:-1] & in_word[1:], [False]])
        continues[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues[:-1])
        last_bytes = np.flatnonzero(in_word & ~continues[1:])

        word_bytes = np.frombuffer(
            lowered.translate(None, WORD_ENDS + PIECE_ENDS), np.uint8
        )
        words = buffers_to_strings(
            word_bytes, lengths_to_offsets(last_bytes + 1 - starts)
        ).view(pa.large_binary())
        row_indices = np.repeat(
            np.arange(len(batch)), np.diff(np.searchsorted(starts, text_offsets))
        )
        languages = batch["lang"].cast(pa.large_binary()).take(row_indices)
        keys = pc.binary_join_element_wise(
            words, languages, pa.scalar(b" ", pa.large_binary())
        ).dictionary_encode()

        is_boundary = np.zeros(len(starts) + 1, bool)
        is_boundary[
            np.searchsorted(
                starts,
                np.append(
                    np.flatnonzero(_byte_membership_mask(lowered, PIECE_ENDS)),
                    text_offsets,
                ),
            )
        ] = 1
        yield keys.dictionary, np.insert(
            keys.indices.to_numpy(), np.flatnonzero(is_boundary), -1
        )


def _byte_membership_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(value in byte_set for value in range(256))), bool
    )


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for keys, indices in _tokenize_words(batches):
        yield pa.record_batch(
            {"key": keys.cast(pa.binary()), "n": np.bincount(indices + 1)[1:]}
        )
