"""SparkSession creation and session-level utilities."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MAX_CONCURRENT_ACTIONS = 16

# Per session and config key: the original value, followed by the override of each active ``setting`` block.
_SETTING_VALUES: dict[tuple[SparkSession, str], list[str | None]] = {}
_SETTING_LOCK = Lock()

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One refresh of a live report generates more classes than the default codegen cache can hold for the next.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # A single generated method for dozens of columns is too large to JIT-compile, which doubles the run time.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # No job adds classes to its session, so executors can skip the remote class lookups from generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site takes several JVM calls per column expression, and a report has thousands.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` to use the one from ``spark-submit``."""
    builder = SparkSession.builder.appName("resultframe").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark config value for the actions inside the block, and restore the original on exit.

    Blocks in different threads may overlap, in which case the original is restored when the last one exits.
    """
    with _SETTING_LOCK:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        value_stack = _SETTING_VALUES.setdefault((spark, key), [previous_value])
        value_stack.append(value)
    try:
        yield
    finally:
        with _SETTING_LOCK:
            del value_stack[-1 - value_stack[::-1].index(value)]
            if len(value_stack) == 1:
                del _SETTING_VALUES[spark, key]
            if value_stack[-1] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value_stack[-1])


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions needed to keep the whole cluster busy."""
    return max(int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), core_count(spark))


def create_local_df(
    spark: SparkSession, schema: str | StructType, rows: list[tuple] | None = None
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, which has size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows or []],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    Returns their results in order. If one fails, its exception is raised after all have finished.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
