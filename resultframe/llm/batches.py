"""Utilities for processing Arrow batches on executors in bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]
# Takes a byte range from within a text and returns the offset of its first valid split point, or None.
FindCut = Callable[[bytes], int | None]

_SEARCH_BYTES = 2**12


def slice_batches_by_bytes(
    batches: Batches, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds at most ``max_bytes`` of ``text``, not counting its first row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(find_run_bounds(end_offsets // max_bytes)):
            yield batch.slice(start, end - start)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int, find_split: FindCut
) -> Iterator[tuple[slice, pa.Array, bool]]:
    """Split non-null texts into chunks, each ending at the first split point or end of text after ``chunk_bytes``.

    Yields the chunk's row slice, its fragment of each row's text, and whether the first fragment is a continuation.
    """
    (data, offsets), start = strings_to_buffers(texts), 0
    while start < len(data):
        min_end = min(start + chunk_bytes, len(data))
        end = text_end = int(offsets[np.searchsorted(offsets, min_end)])
        for search_start in range(min_end, text_end, _SEARCH_BYTES):
            if (
                split_offset := find_split(
                    data[
                        search_start : min(search_start + _SEARCH_BYTES, text_end)
                    ].tobytes()
                )
            ) is not None:
                end = search_start + split_offset
                break
        start_row = np.searchsorted(offsets, start, "right") - 1
        end_row = np.searchsorted(offsets, end)
        yield slice(start_row, end_row), buffers_to_strings(
            data, offsets[start_row : end_row + 1].clip(start, end)
        ), start > offsets[start_row]
        start = end


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the total row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by integer ``keys`` so that no group spans batches. Yield each batch with its group bounds.

    With many small groups, this is far cheaper than having Spark make one call per group.
    """
    pending_group = None
    for batch in filter(len, batches):
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        bounds = find_run_bounds(*(rows[key].to_numpy() for key in keys))
        if len(bounds) > 2:
            yield rows.slice(0, bounds[-2]), bounds[:-1]
        pending_group = rows.slice(bounds[-2])
    if pending_group is not None:
        yield pending_group, np.array([0, pending_group.num_rows])


def strings_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets without copying. Inverse of ``strings_to_buffers``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects every output bit."""
    # The multipliers and shifts are those of the SplitMix64 generator.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
