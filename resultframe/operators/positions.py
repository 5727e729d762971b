"""Consecutive row numbers without shuffling a whole table, or a whole group, into a single task.

Sorted rows are split into chunks: partitions, files or file blocks. Each task numbers its own chunk, and a
table with one row per chunk and group supplies the offset to add. Group keys must not be null.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    spark_partition_id,
    struct,
)

from resultframe.operators.joins import broadcast_if_small
from resultframe.operators.sizing import sort_sized
from resultframe.session import create_local_df
from resultframe.storage.scratch import checkpointed


def with_position(
    df: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 0-based row number sorted by ``order``, restarting for each ``within`` group."""
    sorted_df = df.orderBy(*within, *order)
    chunked_df = sorted_df.withColumns(
        {"_partition": spark_partition_id(), "_index": monotonically_increasing_id()}
    )
    return _number_chunks(
        checkpointed(chunked_df), output_col, within, {"_partition": col("_partition")}
    )


def with_offset(
    df: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    size: Column,
    n_bytes: int = 0,
) -> DataFrame:
    """Add the sum of ``size`` over all preceding rows in ``order``. ``n_bytes`` is the in-memory size, if known."""
    helper_cols = {
        "_partition": spark_partition_id(),
        "_index": monotonically_increasing_id(),
        "_own": size,
    }
    chunked_df = checkpointed(sort_sized(df, order, n_bytes).withColumns(helper_cols))
    chunk_stats_df = chunked_df.groupBy("_partition").agg(
        F.sum("_own").alias("_size"), lit(0).alias("_lowest")
    )
    offsets_df = broadcast(
        _compute_global_chunk_offsets(chunk_stats_df, {"_partition": col("_partition")})
    )
    running_total = F.sum("_own").over(
        Window.partitionBy("_partition").orderBy("_index")
    )
    # Repartition by ID, since the window's hash partitioning would put several chunks in one task.
    partitioned_df = chunked_df.repartitionById(
        max(chunked_df.rdd.getNumPartitions(), 1), "_partition"
    )
    result_df = partitioned_df.join(offsets_df, "_partition").withColumn(
        output_col, col("_shift") + running_total - col("_own")
    )
    return result_df.drop("_shift", *helper_cols)


def with_stored_position(
    scan_df: DataFrame, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based row number to a sorted Parquet table using its storage order, avoiding a second sort."""
    chunked_df = scan_df.withColumns(
        {"_file": col("_metadata.file_name"), "_index": col("_metadata.row_index")}
    )
    return _number_chunks(
        chunked_df, output_col, within, {"_file": file_sort_key(col("_file"))}
    )


def with_line_position(
    scan_df: DataFrame, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based line number to a text scan, ordered by file path and then by position in the file.

    Large files are still read in parallel blocks. The lines are checkpointed because a second scan
    might split the files at different boundaries.
    """
    chunked_df = scan_df.withColumns(
        {
            "_file": col("_metadata.file_path"),
            "_block": col("_metadata.file_block_start"),
            "_index": monotonically_increasing_id(),
        }
    )
    chunk_order = {"_file": file_sort_key(col("_file")), "_block": col("_block")}
    return _number_chunks(checkpointed(chunked_df), output_col, within, chunk_order)


def sort_by_file_position(scan_df: DataFrame) -> DataFrame:
    """Sort rows into file order, which Spark does not preserve when reading multiple files."""
    file_position = struct(
        file_sort_key(col("_metadata.file_path")),
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return scan_df.withColumn("_place", file_position).orderBy("_place").drop("_place")


def file_sort_key(path: Column) -> Column:
    """Return a path sort key that stays correct when the counters in Spark's file names exceed their zero padding."""
    counter_prefix = r"((?:^|/)part-|[-.]c)"
    padded_path = regexp_replace(
        path, counter_prefix + r"(\d+)(?=[-.][^/]*$)", "$1" + r"\0" * 10 + "$2"
    )
    return regexp_replace(
        padded_path, counter_prefix + r"0*(\d{10})(?=[-.][^/]*$)", "$1$2"
    )


def _number_chunks(
    df: DataFrame,
    output_col: str,
    within: Sequence[str],
    chunk_order: dict[str, Column],
) -> DataFrame:
    chunk_keys = [*within, *chunk_order]
    chunk_stats_df = df.groupBy(*chunk_keys).agg(
        count("*").alias("_size"), F.min("_index").alias("_lowest")
    )
    if within:
        window = Window.partitionBy(*within).orderBy(*chunk_order.values())
        offset = F.sum("_size").over(window) - col("_size") - col("_lowest")
        offsets_df = chunk_stats_df.select(*chunk_keys, offset.alias("_shift"))
        offsets_df = broadcast_if_small(offsets_df) or offsets_df
    else:
        offsets_df = broadcast(
            _compute_global_chunk_offsets(chunk_stats_df, chunk_order)
        )
    numbered_df = df.join(offsets_df, chunk_keys).withColumn(
        output_col, col("_index") + col("_shift")
    )
    return numbered_df.drop("_index", "_shift", *chunk_order)


def _compute_global_chunk_offsets(
    chunk_stats_df: DataFrame, chunk_order: dict[str, Column]
) -> DataFrame:
    """Compute chunk offsets on the driver: there is only one row per partition or file, which Spark already lists."""
    chunks = sorted(
        chunk_stats_df.withColumn("rank", struct(*chunk_order.values())).collect(),
        key=lambda c: c.rank,
    )
    starts = accumulate((chunk["_size"] for chunk in chunks), initial=0)
    offsets = [
        (*(chunk[key] for key in chunk_order), start - chunk["_lowest"])
        for chunk, start in zip(chunks, starts)
    ]
    return create_local_df(
        chunk_stats_df.sparkSession,
        chunk_stats_df.select(*chunk_order).schema.add("_shift", "long"),
        offsets,
    )
