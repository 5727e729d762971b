"""Pack tokenised documents into a small number of training sequences using best-two-fit bin packing.

Based on Friesen and Langston, "Analysis of a compound bin packing algorithm" (1991). Pieces of equal length are
interchangeable, so bins are planned from a histogram of piece lengths, whose size depends only on the capacity, and
each bin pattern is reused while enough pieces remain. Spark then numbers the pieces of each length and joins them to
their slots. The whole corpus is therefore packed globally, with no wasted space at partition boundaries.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from resultframe.llm.batches import Batches, ranges
from resultframe.llm.rows import saved
from resultframe.llm.tokens import sanitize_docs, encode_batches, broadcast_tokenizer
from resultframe.operators.joins import with_auto_join_hint
from resultframe.operators.positions import with_position
from resultframe.session import create_local_df

_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
)
_SLOT_SCHEMA = "slot_length long, first long, n_pieces long, per_sequence long, first_sequence long, first_offset long"


class Packing:
    """A packing of all ``docs`` into sequences of at most ``capacity`` token ids.

    Each text is tokenised in full, with null treated as empty, and ``end_id`` is appended. Only documents longer than
    the capacity are split: the first piece holds the remainder and the rest are full length. Every row is packed,
    including duplicates and rows with a null doc_id. Pieces of equal length are assigned in doc_id order. Other
    columns are ignored, and empty input produces no pieces or sequences.
    """

    def __init__(
        self,
        docs: DataFrame,
        capacity: int = 2048,
        tokenizer_file: str | None = None,
        end_id: int = 0,
    ):
        if capacity < 1:
            raise ValueError("capacity must be at least 1")
        tokenize = partial(
            _tokenize_into_pieces,
            broadcast_tokenizer(docs.sparkSession, tokenizer_file),
            end_id,
            capacity,
        )
        pieces = sanitize_docs(docs).mapInArrow(tokenize, _PIECE_SCHEMA)
        self._pieces = saved(
            pieces.withColumn("piece_id", monotonically_increasing_id())
        )
        self._placed = assign_pieces_to_sequences(
            self._pieces.drop("ids"),
            capacity,
            ["doc_id", "piece", "ids_crc32", "piece_id"],
        )

    def placements(self) -> DataFrame:
        """Return one row per piece: doc_id, piece, start (in its document), length, ids_crc32, sequence_id, offset."""
        return self._placed.drop("piece_id")

    def sequences(self) -> DataFrame:
        """Return one row per sequence: ``ids`` as 32-bit little-endian integers, and its pieces' doc_ids and lengths."""
        assignments = saved(self._placed.select("piece_id", "sequence_id", "offset"))
        assigned_pieces = self._pieces.join(
            with_auto_join_hint(assignments), "piece_id"
        )
        sorted_pieces = sort_array(
            collect_list(struct("offset", "doc_id", "length", "ids"))
        )
        ids = aggregate(
            col("pieces.ids"), lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
        )
        return (
            assigned_pieces.select("sequence_id", "offset", "doc_id", "length", "ids")
            .repartition("sequence_id")
            .groupBy("sequence_id")
            .agg(sorted_pieces.alias("pieces"))
            .select("sequence_id", ids, "pieces.doc_id", "pieces.length")
            .toDF("sequence_id", "ids", "doc_ids", "lengths")
        )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int, order_by: list[str]
) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which must be materialized with ``length`` from 1 to ``capacity``."""
    length_counts = dict(pieces.groupBy("length").count().collect())
    # Each bin pattern leaves some length with fewer than half its pieces and fewer than ``capacity`` of them, so the
    # number of slots is bounded by the capacity alone.
    slots = broadcast(
        create_local_df(
            pieces.sparkSession,
            _SLOT_SCHEMA,
            list(_plan_slots(length_counts, capacity)),
        )
    )
    numbered = with_position(pieces, "number", order_by, within=["length"])
    matched = numbered.join(
        slots,
        expr("length = slot_length AND number >= first AND number < first + n_pieces"),
    )
    return matched.selectExpr(
        *pieces.columns,
        "first_sequence + (number - first) DIV per_sequence AS sequence_id",
        "first_offset + (number - first) % per_sequence * length AS offset",
    )


def best_two_fit(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Plan bins from a length histogram. Yield each bin pattern (piece counts by length) and its number of bins."""
    unpacked = np.zeros(capacity + 1, np.int64)
    unpacked[list(length_counts)] = list(length_counts.values())
    while unpacked.any():
        pattern = Counter()
        free_space = _fill_greedily(pattern, unpacked, capacity)
        while free_space and (
            pair := _find_tighter_pair(unpacked, min(pattern), free_space)
        ):
            smallest = min(pattern)
            pattern = pattern - Counter([smallest]) + Counter(pair)
            np.add.at(unpacked, [smallest, *pair], [1, -1, -1])
            free_space = _fill_greedily(
                pattern, unpacked, free_space + smallest - sum(pair)
            )
        n_extra_bins = min(int(unpacked[length]) // n for length, n in pattern.items())
        unpacked[list(pattern)] -= n_extra_bins * np.array(list(pattern.values()))
        yield pattern, 1 + n_extra_bins


def _fill_greedily(pattern: Counter, unpacked: np.ndarray, free_space: int) -> int:
    """Move the longest pieces that fit from ``unpacked`` to ``pattern``, and return the remaining free space."""
    while len(fitting_lengths := np.flatnonzero(unpacked[: free_space + 1])):
        length = int(fitting_lengths[-1])
        n_pieces = min(int(unpacked[length]), free_space // length)
        pattern[length] += n_pieces
        unpacked[length] -= n_pieces
        free_space -= n_pieces * length
    return free_space


def _find_tighter_pair(
    unpacked: np.ndarray, smallest: int, free_space: int
) -> tuple[int, int] | None:
    """Return the best two unpacked pieces to replace the bin's smallest piece, or None if no pair improves the fit.

    Ties go to the most balanced pair, which saves short pieces for filling later gaps.
    """
    max_total = smallest + free_space
    lengths = np.flatnonzero(unpacked[:max_total])
    shorter = lengths[2 * lengths <= max_total][::-1]
    longer = lengths[np.searchsorted(lengths, max_total - shorter, side="right") - 1]
    totals = np.where((longer > shorter) | (unpacked[shorter] > 1), shorter + longer, 0)
    if totals.max(initial=0) <= smallest:
        return None
    return int(shorter[totals.argmax()]), int(longer[totals.argmax()])


def _plan_slots(length_counts: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    assigned_counts, sequence_id = Counter(), 0
    for pattern, n_bins in best_two_fit(length_counts, capacity):
        offset = 0
        for length, per_sequence in sorted(pattern.items(), reverse=True):
            yield length, assigned_counts[
                length
            ], per_sequence * n_bins, per_sequence, sequence_id, offset
            assigned_counts[length] += per_sequence * n_bins
            offset += per_sequence * length
        sequence_id += n_bins


def _tokenize_into_pieces(
    tokenizer: Broadcast, end_id: int, capacity: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for doc_ids, ids, bounds in encode_batches(tokenizer.value, end_id, batches):
        n_pieces = -(-np.diff(bounds) // capacity)
        doc_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
        piece_idx = ranges(np.zeros_like(n_pieces), n_pieces)
        ends = bounds[doc_idx + 1] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
        starts = np.maximum(ends - capacity, bounds[doc_idx])
        piece_bytes = [ids[start:end].tobytes() for start, end in zip(starts, ends)]
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": starts - bounds[doc_idx],
                "length": ends - starts,
                "ids_crc32": pa.array(map(zlib.crc32, piece_bytes), pa.int64()),
                "ids": pa.array(piece_bytes, pa.binary()),
            }
        )
