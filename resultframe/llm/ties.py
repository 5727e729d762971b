"""Rank rows with a distributed sort and keep only those with duplicate keys."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from resultframe.llm.batches import Batches, find_run_bounds
from resultframe.llm.rows import saved
from resultframe.operators.joins import lookup_join

_ROW_BITS = 38


def rank_duplicate_keys(
    df: DataFrame, keys: Sequence[str], position_cols: Sequence[str]
) -> DataFrame:
    """Replace the long-typed ``keys`` with an order-preserving ``rank`` and a ``ties`` count, dropping unique keys.

    Range partitioning also uses ``position_cols`` to avoid skew: a key with a third of all rows is spread over a
    third of the tasks. A task can therefore only finalise runs of equal keys in the interior of a batch. The first and
    last run of each batch may continue elsewhere, so they are aggregated afterwards.
    """
    passthrough_cols = [name for name in df.columns if name not in keys]
    added_ddl = ", ".join([*(f"{key} long" for key in keys), "rank long", "ties long"])
    schema = StructType(
        [*df.select(*passthrough_cols).schema, *StructType.fromDDL(added_ddl)]
    )
    ordered = df.repartitionByRange(*keys, *position_cols).sortWithinPartitions(*keys)
    ranked = saved(ordered.mapInArrow(partial(_rank_runs, list(keys)), schema))

    boundary_rows = ranked.filter(col(keys[0]).isNotNull())
    merged_runs = boundary_rows.groupBy(*keys).agg(
        F.min("rank").alias("rank"), count("*").alias("ties")
    )
    reranked = lookup_join(
        boundary_rows.drop("rank", "ties"),
        merged_runs.filter("ties > 1"),
        keys,
        position_cols,
    )
    return ranked.filter(col(keys[0]).isNull()).unionByName(reranked).drop(*keys)


def _rank_runs(keys: list[str], batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rank each run of equal keys by the offset of its first row. Keys are nulled except in runs at a batch boundary."""
    offset = TaskContext.get().partitionId() << _ROW_BITS
    for batch in filter(len, batches):
        bounds = find_run_bounds(*(batch[key].to_numpy() for key in keys))
        sizes = np.diff(bounds)
        run_ids = np.repeat(np.arange(len(sizes)), sizes)
        is_interior = (run_ids > 0) & (run_ids < run_ids[-1])
        keep_mask = (sizes[run_ids] > 1) | ~is_interior
        filtered, run_ids = batch.filter(keep_mask), run_ids[keep_mask]
        columns = {
            name: filtered[name] for name in batch.schema.names if name not in keys
        }
        columns |= {
            key: pa.array(filtered[key].to_numpy(), mask=is_interior[keep_mask])
            for key in keys
        }
        yield pa.record_batch(
            columns | {"rank": offset + bounds[run_ids], "ties": sizes[run_ids]}
        )
        offset += batch.num_rows
