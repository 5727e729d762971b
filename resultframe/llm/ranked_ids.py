"""Assign ids to keys by frequency rank, and encode a corpus as runs of those ids.

The most frequent keys are broadcast, up to a fixed size limit. If the table exceeds that limit, keys missing from the
broadcast are resolved with a join. That join has little skew, because the broadcast already resolved the hot keys.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    length,
    lit,
    posexplode,
    struct,
)

from resultframe.llm.batches import Batches, find_run_bounds
from resultframe.llm.rows import saved
from resultframe.operators.joins import with_auto_join_hint
from resultframe.operators.positions import with_position

MAX_BROADCAST_BYTES = 48 * 2**20
_MAX_BROADCAST_KEY_BYTES = 24
_ID_BYTES = 8
_IDS_PER_ROW = 512

# Dictionary-encoded corpus chunks: the binary keys, and each position's index into them (-1 for a gap).
EncodedKeyChunks = Iterator[tuple[pa.Array, np.ndarray]]


class RankedIds:
    """A materialized table of distinct binary ``key`` and count ``n``, with a 1-based ``id`` by descending count."""

    def __init__(self, counts: DataFrame):
        self.table = with_position(counts, "id", [desc("n"), "key"]).withColumn(
            "id", col("id") + 1
        )
        totals = counts.agg(F.sum("n"), F.sum(length("key") + _ID_BYTES)).first()
        self.n_occurrences, self._n_bytes = (total or 0 for total in totals)

    def rewrite(
        self, corpus: DataFrame, read: Callable[[Batches], EncodedKeyChunks]
    ) -> DataFrame:
        """Encode the keys that ``read`` extracts from ``corpus`` as materialized ``ids`` arrays.

        Gaps and unknown keys are encoded as 0. Only runs of two or more ids are kept, and every array ends in a gap.
        """
        is_whole = self._n_bytes <= MAX_BROADCAST_BYTES
        is_frequent = col("id") <= MAX_BROADCAST_BYTES // (
            _MAX_BROADCAST_KEY_BYTES + _ID_BYTES
        )
        is_broadcast = lit(is_whole) | (
            is_frequent & (length("key") <= _MAX_BROADCAST_KEY_BYTES)
        )
        shared = corpus.sparkSession.sparkContext.broadcast(
            self.table.filter(is_broadcast).select("key", "id").toArrow()
        )
        schema = (
            "ids array<long>"
            if is_whole
            else "ids array<long>, open_keys array<binary>"
        )
        runs = saved(
            corpus.mapInArrow(partial(_look_up, read, shared, is_whole), schema)
        )
        shared.destroy()
        return (
            runs
            if is_whole
            else saved(
                _join_unresolved_keys(runs, saved(self.table.filter(~is_broadcast)))
            )
        )


def _join_unresolved_keys(runs: DataFrame, id_table: DataFrame) -> DataFrame:
    keyed_runs = runs.withColumn(
        "row", struct("_metadata.file_name", "_metadata.row_index")
    )
    unresolved = keyed_runs.select("row", posexplode("open_keys").alias("place", "key"))
    matches_by_row = unresolved.join(
        with_auto_join_hint(id_table.select("key", "id")), "key"
    ).groupBy("row")
    resolved = matches_by_row.agg(collect_list(struct("place", "id")).alias("found"))
    joined = keyed_runs.select("row", "ids").join(resolved.hint("merge"), "row", "left")
    return joined.select("ids", "found").mapInArrow(
        _fill_unresolved_ids, "ids array<long>"
    )


def _look_up(
    read: Callable, shared: Broadcast, is_whole: bool, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Map keys to ids via the broadcast table. If it is partial, missing keys get id -1 and go in ``open_keys``."""
    known_keys = shared.value["key"].combine_chunks()
    known_ids = shared.value["id"].to_numpy()
    id_lookup = np.append(known_ids, 0 if is_whole else -1)
    for keys, indices in read(batches):
        lookup_indices = (
            pc.index_in(keys, known_keys.cast(keys.type)).fill_null(-1).to_numpy()
        )
        ids = np.append(id_lookup[lookup_indices], 0)[indices]
        run_mask = _mask_id_runs(ids)
        rows = _split_ids_into_rows(ids[run_mask])
        if is_whole:
            yield pa.record_batch({"ids": rows})
        else:
            is_unresolved = ids[run_mask] < 0
            offsets = np.searchsorted(np.flatnonzero(is_unresolved), rows.offsets)
            unresolved_keys = pa.ListArray.from_arrays(
                offsets, keys.take(indices[run_mask][is_unresolved]).cast(pa.binary())
            )
            yield pa.record_batch({"ids": rows, "open_keys": unresolved_keys})


def _fill_unresolved_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        raw_ids = batch["ids"].flatten().to_numpy()
        matches = batch["found"].flatten()
        offsets = batch["ids"].offsets
        ids = raw_ids.clip(0)
        unresolved_positions = np.flatnonzero(raw_ids < 0)
        unresolved_offsets = np.searchsorted(
            unresolved_positions, offsets.to_numpy() - offsets[0].as_py()
        )
        match_indices = (
            unresolved_offsets[pc.list_parent_indices(batch["found"]).to_numpy()]
            + matches.field("place").to_numpy()
        )
        ids[unresolved_positions[match_indices]] = matches.field("id").to_numpy()
        yield pa.record_batch({"ids": _split_ids_into_rows(ids[_mask_id_runs(ids)])})


def _mask_id_runs(ids: np.ndarray) -> np.ndarray:
    """Return a mask selecting runs of two or more nonzero ids and one gap after each. ``ids`` must end in a gap."""
    is_pair_start = (ids[:-1] != 0) & (ids[1:] != 0)
    mask = np.append(is_pair_start, False)
    mask[1:] |= is_pair_start
    mask[2:] |= is_pair_start[:-1]
    return mask


def _split_ids_into_rows(ids: np.ndarray) -> pa.ListArray:
    run_ends = np.flatnonzero(ids == 0) + 1
    row_ends = run_ends[find_run_bounds(run_ends // _IDS_PER_ROW)[1:] - 1]
    return pa.ListArray.from_arrays(np.append(0, row_ends), ids)
