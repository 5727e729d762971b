"""Split a text into overlapping phrases using content-defined chunking.

Based on the synchronising sets of Kempa and Kociumaka (STOC 2019). A position is an anchor if, among the hashes of the
8-byte n-grams starting there or up to ``reach`` bytes later, the first or the last is the strict minimum. A phrase
spans from one anchor through the bytes that determine the next. Identical passages therefore contain identical phrases
regardless of their offset.

A *window* is any span of ``min_bytes`` bytes, identified by its start offset. It is assigned to the first phrase it
fully contains. The few windows that contain no phrase, as in periodic text, are *unassigned* and can only match other
unassigned windows.
"""

import numpy as np
import xxhash

GRAM_BYTES = 8
_BLOCK_SIZE = 2**16
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def split_into_phrases(
    text: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 128-bit phrase hashes and rows (index, first, start, end, limit) for a text of at least one window.

    A phrase spans start..end and is assigned the windows from ``first`` to ``start``. A window ending after ``limit``
    also contains the next phrase. Each range of unassigned windows is a row with hash 0 and a negative index.
    """
    reach = min_bytes // 3 - 2
    anchors = _find_anchors(text, reach)
    starts = anchors[:-1]
    ends = anchors[1:] + reach + GRAM_BYTES
    after_prev_start = np.concatenate([[0], starts + 1])
    first_windows = np.maximum(after_prev_start[:-1], ends - min_bytes)
    limits = np.append(ends - 1, len(text))[1:]
    rows = np.stack(
        [np.arange(len(starts)), first_windows, starts, ends, limits], axis=1
    )
    view = memoryview(text)
    digests = b"".join(
        [
            xxhash.xxh3_128_digest(view[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
    )

    last_unassigned = np.append(
        np.minimum(starts, first_windows - 1), len(text) - min_bytes
    )
    (unassigned,) = (after_prev_start <= last_unassigned).nonzero()
    if len(unassigned):
        # Append an empty sentinel range so that hash 0 is a duplicate key even if the corpus has no other such range.
        first_windows = np.append(after_prev_start[unassigned], 1)
        last_windows = np.append(last_unassigned[unassigned], 0)
        indices = -1 - np.arange(len(first_windows))
        rows = np.concatenate(
            [
                rows,
                np.stack(
                    [
                        indices,
                        first_windows,
                        last_windows,
                        last_windows,
                        last_windows + min_bytes,
                    ],
                    axis=1,
                ),
            ]
        )
        digests += bytes(16 * len(first_windows))
    return np.frombuffer(digests, np.int64).reshape(-1, 2), rows.astype(np.int32)


def _find_anchors(text: np.ndarray, reach: int) -> np.ndarray:
    ngrams = np.ndarray(len(text) - GRAM_BYTES + 1, "<u8", text, strides=(1,))
    anchor_blocks = []
    for block_start in range(0, len(ngrams) - reach, _BLOCK_SIZE):
        hashes = (
            (ngrams[block_start : block_start + _BLOCK_SIZE + reach] * _GOLDEN_RATIO)
            >> 32
        ).astype(np.uint32)
        rolling_min, width = hashes, 1
        while width < reach:
            step = min(width, reach - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        (anchors,) = (
            (hashes[:-reach] < rolling_min[1:]) | (hashes[reach:] < rolling_min[:-1])
        ).nonzero()
        anchor_blocks.append(block_start + anchors)
    return np.concatenate(anchor_blocks)
