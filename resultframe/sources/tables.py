"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

import math
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from resultframe.schemas import TABLE_SCHEMAS
from resultframe.storage.folder import Folder

_MIN_SPLIT_BYTES = 4 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning it across all cores if it is small."""
    return repartition_if_small(
        read_table(spark, data_dir, name), "_metadata.row_index"
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` if its input splits would use at most half the cores. Large inputs are not shuffled.

    Downstream aggregations whose grouping keys include ``keys`` reuse the partitioning.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if not 0 < file_count(df) <= cores // 2:
        return df
    n_splits = sum(
        math.ceil(Folder(spark, unquote(file)).size() / _MIN_SPLIT_BYTES)
        for file in df.inputFiles()
    )
    return df.repartition(cores, *keys) if n_splits <= cores // 2 else df


def file_count(df: DataFrame) -> int:
    """Return the number of input files of ``df`` without transferring their paths from the JVM to Python."""
    return len(df._jdf.inputFiles())


def split_into_loads(
    df: DataFrame, arrival_key: Column, n_loads: int = 2
) -> dict[str, DataFrame]:
    """Split a table into consecutive loads by ranges of the non-null integer ``arrival_key``.

    This lets an interrupted backfill resume after its last completed load. Each load name includes the key range
    and the table's row count, so a table that has since grown is not treated as already loaded.
    """
    ((low, high, n_rows),) = df.agg(
        F.min(arrival_key), F.max(arrival_key), count("*")
    ).collect()
    if not n_rows:
        return {}
    bounds = sorted({low + (high + 1 - low) * i // n_loads for i in range(n_loads + 1)})
    return {
        f"{start}..{end - 1} of {n_rows}": df.filter(
            arrival_key.between(start, end - 1)
        )
        for start, end in pairwise(bounds)
    }
