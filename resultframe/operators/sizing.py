"""Shuffles whose partition count is based on the in-memory size of the data.

Spark sizes tasks by compressed bytes and caps their number at the shuffle partition count. Marks and sparse
subject columns compress very well, so a task that looks small may have gigabytes to sort.
Sizes are estimates: they only affect partitioning and never change a result.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from resultframe.session import core_count, setting, task_count

BYTES_PER_TASK = 2**27
# Typical sizes during a sort: one record excluding its marks, and one complete mark.
RECORD_BYTES = 250
MARK_BYTES = 110
# Approximate upper bound on the ratio of a record's in-memory size to its size in shuffle files.
_SHUFFLE_SHRINKAGE = 16


def fits_one_task(n_bytes: int) -> bool:
    return n_bytes <= BYTES_PER_TASK


def estimate_task_count(spark: SparkSession, n_bytes: int) -> int:
    return max(core_count(spark), math.ceil(n_bytes / BYTES_PER_TASK))


def sort_sized(df: DataFrame, order: Sequence[Column | str], n_bytes: int) -> DataFrame:
    """Sort like ``orderBy``, with enough partitions for about ``n_bytes`` of data."""
    if fits_one_task(n_bytes):
        return df.orderBy(*order)
    return df.repartitionByRange(
        estimate_task_count(df.sparkSession, n_bytes), *order
    ).sortWithinPartitions(*order)


def repartition_sized(df: DataFrame, keys: Sequence[str], n_bytes: int) -> DataFrame:
    """Repartition by ``keys`` for a join, window or aggregation over about ``n_bytes`` of data."""
    return (
        df
        if fits_one_task(n_bytes)
        else df.repartition(estimate_task_count(df.sparkSession, n_bytes), *keys)
    )


@contextmanager
def sized_tasks(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Set scan and shuffle parallelism for actions inside the block to suit about ``n_bytes`` of data.

    Unlike ``repartition_sized``, this leaves query plans unchanged, so hot keys are still partially aggregated
    before the shuffle.
    """
    if fits_one_task(n_bytes):
        yield
        return
    n_tasks = estimate_task_count(spark, n_bytes)
    with (
        setting(spark, "spark.sql.files.minPartitionNum", str(n_tasks)),
        setting(
            spark, "spark.sql.shuffle.partitions", str(max(n_tasks, task_count(spark)))
        ),
        setting(
            spark,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            str(BYTES_PER_TASK // _SHUFFLE_SHRINKAGE),
        ),
    ):
        yield
