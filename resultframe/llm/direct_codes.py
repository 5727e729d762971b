"""Directly addressable codes (DACs) for one segment of token ids.

Based on Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013). Each id is split
into bit chunks, least significant first. Level k stores the k-th chunk of every id that has one, a continuation
bitmap, and a rank directory of that bitmap's cumulative popcounts. The rank of an id's continuation bit is its
position in the next level. Both byte order and bit order are little-endian.
"""

import numpy as np

LEVEL_TYPE = "struct<width:int,chunks:binary,continues:binary,ranks:binary>"
WORDS_PER_RANK = 8
_FLAG_BITS = 1 + 32 / (64 * WORDS_PER_RANK)


def encode(ids: np.ndarray) -> list[dict]:
    """Encode ids as DAC levels. The last level has no continuation bitmap or rank directory."""
    levels, remaining = [], ids.astype(np.uint64)
    for width in find_optimal_widths(ids):
        continues = remaining >= 1 << width
        levels.append(
            {
                "width": width,
                "chunks": _pack_chunks(remaining, width),
                **_build_rank_directory(continues),
            }
        )
        remaining = remaining.take(np.flatnonzero(continues)) >> width
    return levels


def find_optimal_widths(ids: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize encoded size, using dynamic programming over the ids' bit lengths."""
    length_counts = np.bincount(np.maximum(np.frexp(ids)[1], 1), minlength=2)
    n_longer = len(ids) - np.cumsum(length_counts)
    max_bits = len(length_counts) - 1
    best = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        best[low] = min(
            (
                n_longer[low] * (high - low + _FLAG_BITS * (high < max_bits))
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, max_bits + 1)
        )
    return best[0][1]


def access(levels: list[dict], positions: np.ndarray) -> np.ndarray:
    """Return the ids at ``positions``, reading only each id's chunks and one rank directory block per level."""
    ids = np.zeros(len(positions), "<u4")
    pending = np.arange(len(positions))
    shift = 0
    for level in levels:
        ids[pending] |= _read_chunks_at(level, positions) << shift
        if level["continues"]:
            flags = np.frombuffer(level["continues"], np.uint8)
            has_next = ((flags[positions >> 3] >> (positions & 7)) & 1).astype(bool)
            pending = pending[has_next]
            positions = _bitmap_rank(level, positions[has_next])
            shift = shift + level["width"]
    return ids


def decode(levels: list[dict], n_ids: int) -> np.ndarray:
    """Decode all ids. Each level is read sequentially, so the rank directories are not needed."""
    level, *higher_levels = levels
    ids = _unpack_chunks(level["chunks"], level["width"])[:n_ids]
    if higher_levels:
        flags = np.unpackbits(
            np.frombuffer(level["continues"], np.uint8), bitorder="little"
        )
        pending = np.flatnonzero(flags.view(bool))
        ids[pending] |= decode(higher_levels, len(pending)) << level["width"]
    return ids


def _pack_chunks(values: np.ndarray, width: int) -> bytes:
    """Bit-pack the low ``width`` bits of each value. The layout repeats every 64 chunks (``width`` words)."""
    lanes = (
        (np.pad(values, (0, -len(values) % 64)) & ((1 << width) - 1)).reshape(-1, 64).T
    )
    words = np.zeros((width, lanes.shape[1]), "<u8")
    for lane_index, lane in enumerate(lanes):
        word, shift = divmod(lane_index * width, 64)
        words[word] |= lane << shift
        if shift + width > 64:
            words[word + 1] |= lane >> (64 - shift)
    return words.T.tobytes() + bytes(8)


def _unpack_chunks(chunks: bytes, width: int) -> np.ndarray:
    """Unpack all chunks, including padding. Every eighth chunk has the same bit offset, at a ``width``-byte stride."""
    values = np.empty(((len(chunks) - 8) // width, 8), "<u4")
    for lane_index in range(8):
        byte, shift = divmod(lane_index * width, 8)
        values[:, lane_index] = (
            np.ndarray(len(values), "<u8", chunks, byte, (width,)) >> shift
        ) & ((1 << width) - 1)
    return values.ravel()


def _build_rank_directory(continues: np.ndarray) -> dict:
    if not continues.any():
        return {"continues": b"", "ranks": b""}
    bitmap = np.packbits(
        np.pad(continues, (0, -len(continues) % (64 * WORDS_PER_RANK))),
        bitorder="little",
    ).tobytes()
    popcounts = (
        np.bitwise_count(np.frombuffer(bitmap, "<u8"))
        .reshape(-1, WORDS_PER_RANK)
        .sum(axis=1)
    )
    return {
        "continues": bitmap,
        "ranks": (np.cumsum(popcounts) - popcounts).astype("<u4").tobytes(),
    }


def _read_chunks_at(level: dict, positions: np.ndarray) -> np.ndarray:
    """Read the chunks at ``positions`` with unaligned 8-byte loads. Buffer padding keeps the loads in bounds."""
    words = np.ndarray(len(level["chunks"]) - 7, "<i8", level["chunks"], strides=(1,))
    bit_offsets = positions * level["width"]
    return (
        (words[bit_offsets >> 3] >> (bit_offsets & 7)) & ((1 << level["width"]) - 1)
    ).astype(np.uint32)


def _bitmap_rank(level: dict, positions: np.ndarray) -> np.ndarray:
    """Return the number of set bits before each position in the continuation bitmap."""
    block, bit_offsets = np.divmod(positions, 64 * WORDS_PER_RANK)
    words = np.frombuffer(level["continues"], "<u8").reshape(-1, WORDS_PER_RANK)[block]
    n_bits = np.clip(
        bit_offsets[:, None] - 64 * np.arange(WORDS_PER_RANK), 0, 64
    ).astype(np.uint64)
    prefix_bits = np.where(n_bits > 0, words << (64 - np.maximum(n_bits, 1)), 0)
    return np.frombuffer(level["ranks"], "<u4")[block] + np.bitwise_count(
        prefix_bits
    ).sum(axis=1, dtype=np.int64)
