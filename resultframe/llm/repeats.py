"""Exact substring deduplication using distributed prefix doubling over a sparse suffix array.

1. Split texts into phrases (see ``phrases``) and start one suffix at each, roughly one per ``min_bytes / 6`` bytes.
2. Sort the suffixes by their first phrase, then by the pair (rank, rank at offset 1, 2, 4, ...), re-ranking on each
   iteration. A suffix drops out once it is unique, or when it still ties at ``min_bytes``, which confirms a repeat.
3. Repeats rarely start and end at an anchor, so count each window that the ranks leave unresolved, along with all
   other windows that start in an identical phrase. This makes the result byte-exact.

Ties are found with range sorts and counts use partial aggregation, so a passage in every document causes no skew.
Phrases and windows are compared by 128-bit hashes. Each step is materialized to shared storage.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lag,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from resultframe.llm.batches import Batches, strings_to_buffers, slice_batches_by_bytes
from resultframe.llm.expressions import (
    row_fingerprint,
    complement_spans,
    let,
    merge_spans,
    span,
    text_or_empty,
)
from resultframe.llm.phrases import split_into_phrases
from resultframe.llm.rows import saved, unwrap_with_text
from resultframe.llm.ties import rank_duplicate_keys
from resultframe.operators.joins import lookup_join, with_auto_join_hint

MIN_THRESHOLD_BYTES = 16
_OFFSET_COLUMNS = ("index", "first", "start", "end", "limit")
_POSITION_COLUMNS = ["text_key", "index"]


def find_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Return each row's doc_id, n_bytes, maximal repeated (start, end) ``spans``, and the ``kept`` bytes outside them.

    ``text`` holds the kept bytes as valid UTF-8, dropping partial characters left at span boundaries.
    A byte is repeated if it falls in a window of ``min_bytes`` bytes that also occurs at another position, in the same
    text or another. All occurrences count, including the first. Null text is treated as empty. Each row is a separate
    text regardless of its id, so duplicate rows are repeated in full. Other columns are ignored, and empty input
    returns no rows.
    """
    with_spans = _with_repeated_spans(docs.select("doc_id", "text"), min_bytes).select(
        "row.*", "spans"
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    kept_bytes = let(
        text_or_empty().cast("binary"),
        lambda data: _joined(data, complement_spans(col("spans"), length(data))),
    )
    text = _remove_spans(col("text")).alias("text")
    return with_spans.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "spans",
        kept_bytes.cast("binary").alias("kept"),
        text,
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove repeats from ``text`` as in ``find_repeats``, preserving all rows, other columns and null texts."""
    return unwrap_with_text(
        _with_repeated_spans(docs, min_bytes), _remove_spans(col("row.text"))
    )


def _remove_spans(text: Column) -> Column:
    def build_remaining_text(data: Column) -> Column:
        def is_continuation_byte(offset: Column) -> Column:
            return substring(data, offset + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))

        def align_to_char(offset: Column, step: int) -> Column:
            candidates = (offset + step * n for n in range(3))
            return coalesce(
                *(when(~is_continuation_byte(pos), pos) for pos in candidates),
                offset + step * 3,
            )

        gaps = complement_spans(col("spans"), length(data))
        return _joined(
            data,
            transform(
                gaps,
                lambda gap: span(
                    align_to_char(gap["start"], 1), align_to_char(gap["end"], -1)
                ),
            ),
        )

    return when(
        size("spans") > 0, let(text.cast("binary"), build_remaining_text)
    ).otherwise(text)


def _joined(data: Column, gaps: Column) -> Column:
    segments = transform(
        gaps, lambda gap: substring(data, gap["start"] + 1, gap["end"] - gap["start"])
    )
    return array_join(segments.cast("array<string>"), "")


def _with_repeated_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return each document as a ``row`` struct alongside its repeated ``spans``."""
    if min_bytes < MIN_THRESHOLD_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_THRESHOLD_BYTES}")
    eligible_docs = docs.filter(octet_length("text") >= min_bytes)
    texts = eligible_docs.select(
        row_fingerprint().alias("text_key"), col("text").cast("binary")
    )
    phrases = _find_duplicate_phrases(texts, min_bytes)
    duplicate_text_spans = phrases.filter("copies > 1").selectExpr(
        "text_key", "first AS start", "limit AS end"
    )
    confirmed_spans = saved(
        _merged(
            _run_prefix_doubling(phrases, min_bytes).union(duplicate_text_spans)
        ).select("text_key", inline("spans"))
    )
    window_spans = _find_repeated_windows(
        _find_candidate_windows(phrases, confirmed_spans, min_bytes), texts, min_bytes
    )
    spans = saved(_merged(confirmed_spans.union(window_spans)))

    keyed_docs = docs.select(
        row_fingerprint().alias("text_key"), struct("*").alias("row")
    )
    with_spans = keyed_docs.join(with_auto_join_hint(spans), "text_key", "left")
    return with_spans.select("row", coalesce("spans", array()).alias("spans"))


def _merged(spans: DataFrame) -> DataFrame:
    return spans.groupBy("text_key").agg(
        merge_spans(collect_list(struct("start", "end"))).alias("spans")
    )


def _is_phrase() -> Column:
    """Return true for phrase rows and false for window ranges that have no phrase."""
    return col("index") >= 0


def _find_duplicate_phrases(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return non-unique phrases with their ranks. Identical texts are deduplicated and counted in ``copies``."""
    schema = ", ".join(
        [
            "high long",
            "low long",
            "text_key binary",
            *(f"{name} int" for name in _OFFSET_COLUMNS),
        ]
    )
    duplicates = rank_duplicate_keys(
        texts.mapInArrow(partial(_extract_phrases, min_bytes), schema),
        ["high", "low"],
        _POSITION_COLUMNS,
    )
    return saved(
        duplicates.groupBy("text_key", *_OFFSET_COLUMNS, "rank").agg(
            count("*").alias("copies")
        )
    )


def _extract_phrases(min_bytes: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield a partition's phrases. Two copies of a text are enough to confirm a repeat, so the rest are skipped."""
    copy_counts = Counter()
    for batch in slice_batches_by_bytes(batches, 4 * 2**20):
        data, bounds = strings_to_buffers(batch["text"])
        phrases_by_row = {}
        for row, key in enumerate(batch["text_key"].to_pylist()):
            copy_counts[key] += 1
            if copy_counts[key] <= 2:
                phrases_by_row[row] = split_into_phrases(
                    data[bounds[row] : bounds[row + 1]], min_bytes
                )
        if phrases_by_row:
            hashes, offsets = (
                np.concatenate(arrays).T for arrays in zip(*phrases_by_row.values())
            )
            keys = batch["text_key"].take(
                np.repeat(
                    list(phrases_by_row),
                    [len(row_hashes) for row_hashes, _ in phrases_by_row.values()],
                )
            )
            yield pa.record_batch(
                {
                    "high": hashes[0],
                    "low": hashes[1],
                    "text_key": keys,
                    **dict(zip(_OFFSET_COLUMNS, offsets)),
                }
            )


def _run_prefix_doubling(phrases: DataFrame, min_bytes: int) -> DataFrame:
    """Return the (start, end) spans of duplicate prefixes that are at least ``min_bytes`` long."""
    duplicates = phrases.filter(_is_phrase()).select(
        *_POSITION_COLUMNS, "start", "end", "rank"
    )
    meets_min_bytes = col("end") - col("start") >= min_bytes
    offset = 1
    confirmed_dfs = [duplicates.filter(meets_min_bytes)]
    while not (short_prefixes := duplicates.filter(~meets_min_bytes)).isEmpty():
        successors = duplicates.selectExpr(
            "text_key", f"index - {offset} AS index", "end", "rank AS later_rank"
        )
        rank_pairs = short_prefixes.selectExpr(
            *_POSITION_COLUMNS, "start", "rank AS own_rank"
        ).join(successors, _POSITION_COLUMNS)
        duplicates = rank_duplicate_keys(
            rank_pairs, ["own_rank", "later_rank"], _POSITION_COLUMNS
        ).drop("ties")
        confirmed_dfs.append(duplicates.filter(meets_min_bytes))
        offset *= 2
    return reduce(DataFrame.unionByName, confirmed_dfs).select(
        "text_key", "start", "end"
    )


def _find_candidate_windows(
    phrases: DataFrame, confirmed_spans: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the ranges of windows to count, with start offsets from ``first`` to ``last``.

    Unresolved ranges have a ``doubt_id``; the others are included as potential matches for them. A window that
    covers a unique phrase is itself unique, and a window inside confirmed spans is already resolved.
    """
    by_index_desc = Window.partitionBy("text_key").orderBy(desc("index"))
    precedes_unique = ~lag("index").over(by_index_desc).eqNullSafe(col("index") + 1)
    with_stops = phrases.withColumn("stop", when(precedes_unique, col("limit")))
    last_start = least(
        "start", when(_is_phrase(), F.min("stop").over(by_index_desc) - min_bytes)
    )
    candidates = with_stops.select(
        "text_key", "rank", "first", last_start.alias("last")
    ).filter("first <= last")

    combined = candidates.unionByName(
        confirmed_spans.withColumnRenamed("start", "first"), allowMissingColumns=True
    )
    confirmed_end = coalesce(
        F.max("end").over(Window.partitionBy("text_key").orderBy("first")), lit(0)
    )
    flagged = saved(
        combined.withColumn("in_doubt", confirmed_end < col("last") + min_bytes).filter(
            "rank IS NOT NULL"
        )
    )

    ranges_to_count = lookup_join(
        flagged,
        flagged.filter("in_doubt").select("rank").distinct(),
        ["rank"],
        ["text_key"],
        "semi",
    )
    chunks = ranges_to_count.withColumn(
        "first", explode(sequence("first", "last", lit(min_bytes)))
    )
    unresolved_id = when(col("in_doubt"), monotonically_increasing_id())
    last_start = least("last", col("first") + min_bytes - 1)
    return saved(
        chunks.select(
            "text_key",
            "first",
            last_start.alias("last"),
            unresolved_id.alias("doubt_id"),
        )
    )


def _find_repeated_windows(
    ranges: DataFrame, texts: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the (start, end) spans covered by unresolved windows that occur more than once.

    A unique window keeps its position through the aggregation. The repeated windows are the complement of the unique
    ones, which avoids a join on the window hash.
    """
    range_list = collect_list(array("first", "last", "doubt_id")).alias("ranges")
    texts_with_ranges = texts.join(
        with_auto_join_hint(saved(ranges.groupBy("text_key").agg(range_list))),
        "text_key",
    )

    def extract_passage(window_range: Column) -> Column:
        first = window_range[0].cast("int")
        last = window_range[1].cast("int")
        unresolved_id = window_range[2]
        data = substring("text", first + 1, last - first + min_bytes)
        return struct(data.alias("data"), unresolved_id.alias("doubt_id"))

    passages = texts_with_ranges.select(inline(transform("ranges", extract_passage)))
    passage_counts = passages.groupBy("data").agg(
        count("*").alias("n"), F.min("doubt_id").alias("doubt_id")
    )
    with_shifts = passage_counts.withColumn(
        "shift", explode(sequence(lit(0), length("data") - min_bytes))
    )
    window_bytes = substring("data", col("shift") + 1, min_bytes)
    aggregates = (
        F.sum("n").alias("n"),
        F.min("doubt_id").alias("doubt_id"),
        F.min("shift").alias("shift"),
    )
    window_counts = with_shifts.groupBy(
        xxhash64(window_bytes), xxhash64(lit(1), window_bytes)
    ).agg(*aggregates)

    unique_windows = window_counts.filter("n = 1 AND doubt_id IS NOT NULL")
    unique_windows = unique_windows.groupBy("doubt_id").agg(
        collect_list("shift").alias("unique")
    )
    unresolved = ranges.filter("doubt_id IS NOT NULL").join(
        unique_windows, "doubt_id", "left"
    )
    repeated_shifts = array_except(
        sequence(lit(0), col("last") - col("first")), coalesce("unique", array())
    )
    repeated = unresolved.withColumn("shifts", repeated_shifts).filter(
        size("shifts") > 0
    )
    start = col("first") + array_min("shifts")
    end = col("first") + array_max("shifts") + min_bytes
    return repeated.select("text_key", start.alias("start"), end.alias("end"))
