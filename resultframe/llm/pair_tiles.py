"""Count adjacent pairs (bigrams) in sequences of frequency-ranked ids.

The pair count matrix is split into tiles. Frequent ids are small, so most occurrences fall in a few dense tiles in
one corner, where a pair directly indexes its counter. Sparse tiles are counted by sorting their coordinates.
Tasks shuffle only pre-aggregated counts, hash-partitioned by pair, so neither a tile nor a word becomes a hot key.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from resultframe.llm.batches import (
    Batches,
    find_run_bounds,
    mix_hash64,
    rebatch_by_group,
)
from resultframe.session import task_count

TILE_BITS = 8
IDS_PER_CHUNK = 2**21
PAIRS_PER_SHARD = 2**21
# A tile is dense if it has at most this many cells per occurrence. This also bounds the total memory of dense tiles.
_CELLS_PER_OCCURRENCE = 4
_COLUMNS = ("left", "right", "n")

PairCounts = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_frequent_pairs(sequences: DataFrame, n_ids: int, min_count: int) -> DataFrame:
    """Return the adjacent pairs (left, right) with count n >= ``min_count`` in the ``ids`` arrays; 0 is a separator.

    Each pair includes its ``key`` from ``encode_pair_keys``. ``n_ids`` is an upper bound on the number of ids, used to
    size the shards so that each fits in a task.
    """
    n_shards = max(
        4 * task_count(sequences.sparkSession), math.ceil(n_ids / PAIRS_PER_SHARD)
    )
    array_fields = ", ".join(f"{name} array<long>" for name in _COLUMNS)
    partial_counts = sequences.mapInArrow(
        partial(_count_pairs_per_chunk, TILE_BITS, IDS_PER_CHUNK, n_shards),
        f"shard long, {array_fields}",
    )
    partitioned = partial_counts.repartition("shard").sortWithinPartitions("shard")
    return partitioned.mapInArrow(
        partial(_merge_shard_counts, TILE_BITS, min_count),
        "left long, right long, n long, key binary",
    )


def count_pairs_in_tiles(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray | None, tile_bits: int
) -> PairCounts:
    """Return the distinct pairs and their total counts. If ``weights`` is None, each occurrence counts once.

    Tile row and column indices use 31 bits each, which supports half a trillion ids with tiles 256 ids wide.
    """
    low_mask = 2**tile_bits - 1
    cell_bits = 2 * tile_bits
    encoded = pa.array(
        (left >> tile_bits << 32) | (right >> tile_bits)
    ).dictionary_encode()
    tile_keys = encoded.dictionary.to_numpy()
    tile_idx = encoded.indices.to_numpy().astype(np.int64)
    cell_idx = ((left & low_mask) << tile_bits) | (right & low_mask)
    is_dense = np.bincount(tile_idx) * _CELLS_PER_OCCURRENCE >= 2**cell_bits

    results = []
    for tile_mask, count_fn in (
        (is_dense, _count_dense),
        (~is_dense, _count_by_sorting),
    ):
        pair_idx = np.flatnonzero(tile_mask[tile_idx])
        slots = (np.cumsum(tile_mask) - 1)[tile_idx[pair_idx]]
        addresses, totals = count_fn(
            (slots << cell_bits) | cell_idx[pair_idx],
            None if weights is None else weights[pair_idx],
        )
        pair_tile_keys = tile_keys[tile_mask][addresses >> cell_bits]
        row_offsets = pair_tile_keys >> 32 << tile_bits
        col_offsets = (pair_tile_keys & 0xFFFFFFFF) << tile_bits
        results.append(
            (
                row_offsets | ((addresses >> tile_bits) & low_mask),
                col_offsets | (addresses & low_mask),
                totals,
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def _count_dense(
    addresses: np.ndarray, weights: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.bincount(addresses, weights)
    nonzero_addresses = np.flatnonzero(counts)
    return nonzero_addresses, counts[nonzero_addresses].astype(np.int64)


def _count_by_sorting(
    addresses: np.ndarray, weights: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    if weights is None:
        return np.unique(addresses, return_counts=True)
    order = np.argsort(addresses)
    starts = find_run_bounds(addresses[order])[:-1]
    return addresses[order[starts]], np.add.reduceat(weights[order], starts)


def iter_id_chunks(batches: Batches, chunk_size: int) -> Iterator[np.ndarray]:
    """Concatenate the ``ids`` arrays, which must each end in a separator, into chunks of about ``chunk_size`` ids."""
    buffer, n_buffered = [], 0
    for batch in filter(len, batches):
        id_arrays = batch["ids"]
        for start, end in pairwise(
            find_run_bounds(id_arrays.offsets.to_numpy()[1:] // max(chunk_size // 8, 1))
        ):
            buffer.append(id_arrays[start:end].flatten().to_numpy())
            n_buffered += len(buffer[-1])
            if n_buffered >= chunk_size:
                yield np.concatenate(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer)


def find_pair_positions(ids: np.ndarray) -> np.ndarray:
    """Return the start positions of adjacent pairs in which neither id is the separator 0."""
    return np.flatnonzero((ids[:-1] != 0) & (ids[1:] != 0))


def encode_pair_keys(left: np.ndarray, right: np.ndarray) -> pa.Array:
    """Encode each pair as a 16-byte key.

    Keys are little-endian because Arrow's hash tables make little use of the last bytes of a machine word.
    """
    pairs = np.stack([left, right], axis=1, dtype="<i8")
    return pa.Array.from_buffers(pa.binary(16), len(pairs), [None, pa.py_buffer(pairs)])


def _count_pairs_per_chunk(
    tile_bits: int, chunk_size: int, n_shards: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for ids in iter_id_chunks(batches, chunk_size):
        positions = find_pair_positions(ids)
        left, right, counts = count_pairs_in_tiles(
            ids[positions], ids[positions + 1], None, tile_bits
        )
        shard = mix_hash64(((left << 32) + right).view(np.uint64)) % n_shards
        order = np.argsort(shard.astype(np.min_scalar_type(n_shards)), kind="stable")
        bounds = find_run_bounds(shard[order])
        list_arrays = (
            pa.ListArray.from_arrays(bounds, column[order])
            for column in (left, right, counts)
        )
        yield pa.record_batch(
            {
                "shard": shard[order[bounds[:-1]]].view(np.int64),
                **dict(zip(_COLUMNS, list_arrays)),
            }
        )


def _merge_shard_counts(
    tile_bits: int, min_count: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_group(batches, ["shard"]):
        for start, end in pairwise(bounds):
            merged = count_pairs_in_tiles(
                *(batch[name][start:end].flatten().to_numpy() for name in _COLUMNS),
                tile_bits,
            )
            left, right, counts = (column[merged[-1] >= min_count] for column in merged)
            yield pa.record_batch(
                {
                    "left": left,
                    "right": right,
                    "n": counts,
                    "key": encode_pair_keys(left, right).cast("binary"),
                }
            )
