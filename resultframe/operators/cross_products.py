"""Sums of pairwise products of sparse row entries, pre-aggregated in each task to avoid emitting a row per pair."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

MAX_PAIRS_PER_BATCH = 2**19


def sum_cross_products(df: DataFrame, **products: tuple[str, str]) -> DataFrame:
    """Sum ``products`` for each pair of codes ``code_a`` <= ``code_b`` over the rows in which they co-occur.

    ``df`` must have ``entries``, an array of structs with a ``code`` (unique within the row) and numeric fields.
    Each of ``products`` multiplies a field of the ``code_a`` entry by a field of the ``code_b`` entry.
    The constant field ``one`` is always available. Task memory is independent of the number of codes.
    """
    fields = {field for pair in products.values() for field in pair} - {"one"}
    max_pairs = MAX_PAIRS_PER_BATCH

    def sum_batch_products(entries: pa.ListArray) -> Iterator[pa.RecordBatch]:
        flat = entries.flatten()
        lengths = entries.value_lengths().to_numpy()
        codes = flat.field("code").unique().sort()
        code_ids = pc.index_in(flat.field("code"), codes).to_numpy().astype(np.int64)
        order = np.lexsort((code_ids, np.repeat(np.arange(len(entries)), lengths)))
        values = {
            field: flat.field(field).to_numpy()[order].astype(float) for field in fields
        }
        values["one"], code_ids = np.ones(len(flat)), code_ids[order]

        # Pair each entry with itself and with the later entries in its row.
        positions = np.arange(len(flat))
        n_pairs = np.repeat(np.cumsum(lengths), lengths) - positions
        for chunk in np.split(
            positions, np.flatnonzero(np.diff(np.cumsum(n_pairs) // max_pairs)) + 1
        ):
            a = np.repeat(chunk, n_pairs[chunk])
            b = (
                a
                + np.arange(len(a))
                - np.repeat(np.cumsum(n_pairs[chunk]) - n_pairs[chunk], n_pairs[chunk])
            )
            pairs = pa.array(code_ids[a] * len(codes) + code_ids[b]).dictionary_encode()
            pair_ids, (first, second) = pairs.indices.to_numpy(), np.divmod(
                pairs.dictionary.to_numpy(), len(codes)
            )
            sums = {
                name: np.bincount(pair_ids, values[x][a] * values[y][b])
                for name, (x, y) in products.items()
            }
            yield pa.record_batch(
                {"code_a": codes.take(first), "code_b": codes.take(second), **sums}
            )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from sum_batch_products(batch["entries"])

    schema = ", ".join(
        ["code_a string", "code_b string", *(f"{name} double" for name in products)]
    )
    partial_sums = (
        df.select("entries")
        .filter(size("entries") > 0)
        .mapInArrow(compute_partial_sums, schema)
    )
    return partial_sums.groupBy("code_a", "code_b").agg(
        *(F.sum(name).alias(name) for name in products)
    )
