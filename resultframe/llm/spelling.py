"""Group rare spellings under a much more frequent word at edit distance 1.

Neighbours are found with an index of variable-length grams (see ``variable_grams``), split into shards that each fit
in a task. A shard covers the edits in one range of positions and holds the words that match outside that range.
Oversized shards are bisected until none remain, so a stem shared by a third of all words causes no skew. Each
neighbour pair belongs to exactly one shard, and tasks emit only a count and the best neighbour per word, not the pairs.
"""

import math
import string
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    regexp_extract_all,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
)

from resultframe.llm.batches import Batches, find_run_bounds, rebatch_by_group
from resultframe.llm.rows import saved
from resultframe.llm.variable_grams import (
    GramDictionary,
    max_affected_grams,
    find_edit_positions,
    to_code_point_matrix,
    merge_posting_lists,
)
from resultframe.operators.joins import with_auto_join_hint
from resultframe.session import task_count

LETTER = r"[A-Za-zÀ-ÿ]"
SHARD_WORDS = 2_048
# Small shards are indexed together in blocks of roughly this many letters.
_BLOCK_LETTERS = 2**13
_VERIFIED_LETTERS = 2**22


def extract_word_occurrences(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """Return doc_id and ``word`` for each maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Null or empty texts yield no words. Duplicate rows all count, other columns are ignored, and empty input returns
    no rows.
    """
    matches = regexp_extract_all(
        "text", lit(f"(?<!{LETTER}){LETTER}{{{min_length},}}+"), 0
    )
    word = col("word")
    lowercased = when(
        word.rlike("[A-Z]"),
        translate(word, string.ascii_uppercase, string.ascii_lowercase),
    )
    return docs.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", lowercased.otherwise(word)
    )


def group_spellings(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and n >= ``min_count`` occurrences.

    The columns are word, form, root, n, n_near and form_n. Two such words are neighbours if they differ by one
    inserted, deleted or substituted code point. A word's form is its most frequent neighbour, with ties broken by
    code-point order, provided it is at least ``ratio`` times as frequent; otherwise form and form_n are null. Its root
    is the last word in the chain of forms.

    Each input row is one occurrence. Null words and other columns are ignored, and empty input returns no rows.
    """
    if min_length < 1 or ratio < 2:
        raise ValueError("min_length must be at least 1 and ratio at least 2")
    counts = (
        occurrences.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    words = saved(counts.filter(col("n") >= min_count))
    has_form = col("best_n") >= ratio * col("n")
    with_forms = saved(
        find_near_words(words).select(
            "word",
            when(has_form, col("best")).alias("form"),
            "n",
            "n_near",
            when(has_form, col("best_n")).alias("form_n"),
        )
    )
    root = coalesce("root", "form", "word").alias("root")
    variants = with_forms.filter("form IS NOT NULL").join(
        with_auto_join_hint(_resolve_roots(with_forms, ratio)), "form", "left"
    )
    with_roots = variants.unionByName(
        with_forms.filter("form IS NULL"), allowMissingColumns=True
    )
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def find_near_words(words: DataFrame) -> DataFrame:
    """Add each word's neighbour count (``n_near``) and most frequent neighbour (``best``, ``best_n``).

    ``words`` must be a materialised table of distinct words with their counts ``n``.
    """
    partitioned = _assign_shards(words).repartition(
        task_count(words.sparkSession), "shard"
    )
    shard_results = partitioned.sortWithinPartitions(
        "size", "shard", "is_longer"
    ).mapInArrow(
        partial(_search_shards, GramDictionary(words)),
        "word string, n long, n_near long, best string, best_n long",
    )
    partials = shard_results.unionByName(
        words.withColumn("n_near", lit(0)), allowMissingColumns=True
    )
    best = F.min(when(col("n_near") > 0, struct(-col("best_n"), "best")))["best"].alias(
        "best"
    )
    return partials.groupBy("word", "n").agg(
        F.sum("n_near").alias("n_near"), best, F.max("best_n").alias("best_n")
    )


def _resolve_roots(with_forms: DataFrame, ratio: int) -> DataFrame:
    """Resolve the ``root`` of each form that itself has a form, using pointer jumping.

    Counts grow by at least ``ratio`` at every step of a chain, which bounds the number of iterations.
    """
    edges = with_forms.filter("form IS NOT NULL")
    forms = edges.select("form").distinct().hint("merge")
    roots = saved(
        edges.selectExpr("word AS form", "form AS root", "n", "form_n").join(
            forms, "form", "semi"
        )
    )
    max_ratio = roots.agg(F.max("form_n") / F.min("n")).first()[0] or ratio
    max_chain_length = math.ceil(math.log(max_ratio, ratio))
    for _ in range((max_chain_length - 1).bit_length()):
        next_hops = roots.selectExpr("form AS root", "root AS further").hint("merge")
        roots = saved(
            roots.join(next_hops, "root", "left").select(
                "form", coalesce("further", "root").alias("root")
            )
        )
    return roots.select("form", "root")


def _assign_shards(words: DataFrame) -> DataFrame:
    """Assign each word to the shards for its own length and to those for words one letter shorter."""
    exploded = words.select("word", "n", explode(lit([False, True])).alias("is_longer"))
    size = length("word") - col("is_longer").cast("int")
    sharded = _bisect_position_ranges(
        exploded.withColumns({"size": size, "start": lit(0), "end": size})
    )
    finalised = []
    while True:
        counts = sharded.filter("end - start > 1").groupBy("shard").count()
        oversized = saved(counts.filter(col("count") > SHARD_WORDS).select("shard"))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, [*finalised, sharded])
        oversized = with_auto_join_hint(oversized)
        finalised.append(sharded.join(oversized, "shard", "anti"))
        sharded = _bisect_position_ranges(
            saved(sharded.join(oversized, "shard", "semi"))
        )


def _bisect_position_ranges(words: DataFrame) -> DataFrame:
    """Emit one row per half of each word's position range, sharded by a hash of the text outside that half."""
    start, end = col("start"), col("end")
    middle = shiftright(start + end, 1)
    halves = words.withColumn(
        "half", explode(array(array(start, middle), array(middle, end)))
    )
    narrowed = halves.withColumns(
        {"start": col("half")[0], "end": col("half")[1]}
    ).filter(start < end)
    affixes = F.left("word", start), F.right("word", col("size") - end)
    return narrowed.withColumn("shard", xxhash64("size", start, end, *affixes)).drop(
        "half"
    )


def _search_shards(
    dictionary: GramDictionary, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_group(batches, ["size", "shard"]):
        n_words = np.diff(bounds)
        has_pairs = (n_words > 1) & ~batch["is_longer"].to_numpy(zero_copy_only=False)[
            bounds[:-1]
        ]
        sizes = batch["size"].to_numpy()[bounds[:-1]]
        block_ids = np.cumsum(n_words * sizes * has_pairs) // _BLOCK_LETTERS
        shards = batch.filter(np.repeat(has_pairs, n_words))
        block_bounds = find_run_bounds(
            shards["size"].to_numpy(), np.repeat(block_ids, n_words * has_pairs)
        )
        if results := [
            _search_block(dictionary, shards[start:end])
            for start, end in pairwise(block_bounds)
        ]:
            yield pa.concat_batches(results)


def _search_block(dictionary: GramDictionary, block: pa.RecordBatch) -> pa.RecordBatch:
    """Return the neighbour count and best neighbour of each matched word in a block of shards with the same ``size``."""
    left, right = _find_near_pairs(dictionary, block)
    left, right = np.append(left, right), np.append(right, left)
    sort_order = pc.sort_indices(
        block, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    best_rank = np.full(len(block), len(block))
    np.minimum.at(best_rank, left, np.argsort(sort_order)[right])
    n_near = np.bincount(left, minlength=len(block))
    matched = block.filter(n_near > 0)
    best = block.take(sort_order[best_rank[n_near > 0]])
    columns = [
        matched["word"],
        matched["n"],
        n_near[n_near > 0],
        best["word"],
        best["n"],
    ]
    return pa.record_batch(columns, names=["word", "n", "n_near", "best", "best_n"])


def _find_near_pairs(
    dictionary: GramDictionary, block: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of candidate pairs at edit distance 1 whose edit falls in their shard's position range."""
    size = block["size"][0].as_py()
    is_longer = block["is_longer"].to_numpy(zero_copy_only=False)
    code_points = to_code_point_matrix(block["word"].to_pylist(), size + 1)
    starts, ends, shards = (
        block[name].to_numpy() for name in ("start", "end", "shard")
    )
    grams, lengths = dictionary.decompose(code_points)
    left, right = merge_posting_lists(
        grams, max_affected_grams(lengths, starts, ends), is_longer, shards
    )
    positions = np.empty(len(left), np.int64)
    chunk_size = _VERIFIED_LETTERS // size + 1
    for chunk in (
        slice(offset, offset + chunk_size) for offset in range(0, len(left), chunk_size)
    ):
        positions[chunk] = find_edit_positions(
            code_points[left[chunk]], code_points[right[chunk]], is_longer[right[chunk]]
        )
    # An insertion at the end of a word is attributed to the last position.
    positions = positions.clip(max=size - 1)
    in_range = (starts[left] <= positions) & (positions < ends[left])
    return left[in_range], right[in_range]
