"""Convert Arrow batches to Python in small slices, because parsed text takes many times more memory as objects."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa

SLICE_BYTES = 2**18


def iter_row_slices(columns: Sequence[pa.Array]) -> Iterator[Iterator[tuple]]:
    """Yield all rows in order, in one or more slices. Each slice holds at most SLICE_BYTES, or else a single row."""
    midpoint = len(columns[0]) // 2
    if midpoint and sum(column.nbytes for column in columns) > SLICE_BYTES:
        yield from iter_row_slices([column[:midpoint] for column in columns])
        yield from iter_row_slices([column[midpoint:] for column in columns])
    else:
        yield zip(*(column.to_pylist() for column in columns))


def apply_to_rows(
    helper: Callable, columns: Sequence[pa.Array], return_type: pa.DataType
) -> pa.Array:
    """Apply ``helper`` to each row. The result is null where the first column is null."""
    results = (
        [None if row[0] is None else helper(*row) for row in rows]
        for rows in iter_row_slices(columns)
    )
    return pa.concat_arrays(
        [pa.array(slice_results, return_type) for slice_results in results]
    )
