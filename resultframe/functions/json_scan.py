"""Structural JSON scanning: find the brackets and commas outside strings, and their nesting depth, without parsing.

The only state a block needs from the preceding text is whether a string is open and the current depth. Each block
summarises its effect on both, so a prefix sum over those summaries lets every block be split by a separate task.
A block must not start inside an escape sequence. Validating the resulting fragments is left to a JSON parser.
"""

import numpy as np

SUMMARY_TYPE = "n_quotes long, rise_outside long, rise_inside long"

_OPENING, _CLOSING, _QUOTE, _COMMA = 1, 2, 3, 4
_MARKS = {
    "[": _OPENING,
    "{": _OPENING,
    "]": _CLOSING,
    "}": _CLOSING,
    '"': _QUOTE,
    ",": _COMMA,
}
_KIND_OF_BYTE = bytes(_MARKS.get(chr(byte), 0) for byte in range(256))


def summarise_block(block: str) -> tuple[int, int, int]:
    """Return a block's quote count and its net depth change when starting outside and inside a string, respectively."""
    _, kinds, depth_deltas, quote_parity = _marks(block.encode())
    return (
        int((kinds == _QUOTE).sum()),
        int(depth_deltas[~quote_parity].sum()),
        int(depth_deltas[quote_parity].sum()),
    )


def split_elements(
    block: str,
    opens: bool = True,
    closes: bool = True,
    in_string: bool = False,
    depth: int = 0,
) -> list[str] | None:
    """Split a block of a JSON array at top-level commas, dropping the outer brackets.

    Returns None if ``closes`` is set but the closing bracket is missing.
    """
    if opens:
        block, depth = block.lstrip()[1:], 1
    if closes:
        block = block.rstrip()
        if not block.endswith("]"):
            return None
        block = block[:-1]
    data = block.encode()
    offsets, kinds, depth_deltas, quote_parity = _marks(data)
    outside_string = quote_parity == in_string
    commas = offsets[
        (kinds == _COMMA)
        & outside_string
        & (depth + np.cumsum(depth_deltas * outside_string) == 1)
    ].tolist()
    return [
        data[prev_comma + 1 : end].decode()
        for prev_comma, end in zip([-1, *commas], [*commas, len(data)])
    ]


def find_nesting_boundaries(data: bytes, levels: int) -> list[tuple[int, bool]]:
    """Return (offset, is start) for the start and end of each array or object at a depth divisible by ``levels``."""
    offsets, _, depth_deltas, quote_parity = _marks(data)
    depth_deltas[quote_parity] = 0
    is_boundary = (depth_deltas != 0) & (
        (np.cumsum(depth_deltas) + (depth_deltas < 0)) % levels == 0
    )
    return list(
        zip(
            (offsets + (depth_deltas < 0))[is_boundary].tolist(),
            (depth_deltas > 0)[is_boundary].tolist(),
        )
    )


def _marks(data: bytes) -> tuple[np.ndarray, ...]:
    """Return the offset, kind, depth change and running quote parity (True if odd) of each bracket, quote and comma."""
    masked = data.replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
    byte_kinds = np.frombuffer(masked.translate(_KIND_OF_BYTE), np.uint8)
    offsets = np.flatnonzero(byte_kinds)
    kinds = byte_kinds[offsets]
    depth_deltas = (kinds == _OPENING).astype(np.int64) - (kinds == _CLOSING)
    return offsets, kinds, depth_deltas, np.logical_xor.accumulate(kinds == _QUOTE)
