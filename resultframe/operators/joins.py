"""Many-to-one joins for heavily skewed keys.

Spark splits a skewed join automatically only if both sides come directly from a shuffle. Here the other side
is usually an aggregate over the same key, so hot keys are detected and salted explicitly.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from resultframe.operators.sizing import repartition_sized
from resultframe.session import create_local_df, task_count
from resultframe.storage.scratch import checkpointed

BROADCAST_MAX_ROWS = 500_000
BROADCAST_MAX_BYTES = 32 * 2**20

HOT_KEY_ROWS = 20_000
# Expected number of sampled rows for a key with HOT_KEY_ROWS rows; this sets the sampling fraction.
HOT_KEY_SIGHTINGS = 100
SALTS_PER_TASK = 4


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether a materialized table is within the broadcast row and byte limits, measured on the executors."""
    row_bytes = lit(8 * len(df.columns))
    for name in _get_variable_width_columns(df):
        row_bytes += octet_length(to_json(array(name)))
    ((n_rows, n_bytes),) = df.agg(count("*"), F.sum(row_bytes)).collect()
    return (
        n_rows <= (BROADCAST_MAX_ROWS if max_rows is None else max_rows)
        and (n_bytes or 0) <= BROADCAST_MAX_BYTES
    )


def with_auto_join_hint(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Hint a materialized table for broadcast if it fits, otherwise for a sort-merge join so Spark can handle skew."""
    return with_join_hint(df, fits_broadcast(df, max_rows))


def with_join_hint(df: DataFrame, can_broadcast: bool) -> DataFrame:
    """Like ``with_auto_join_hint``, but use a precomputed ``fits_broadcast`` result."""
    return broadcast(df) if can_broadcast else df.hint("merge")


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame | None:
    """Return a broadcast copy of ``df``, computed once, or None if it exceeds the row or byte limit.

    No data leaves the executors until its size is known to fit.
    """
    max_rows = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    if _get_variable_width_columns(df):
        head = checkpointed(df.limit(max_rows + 1))
        return broadcast(head) if fits_broadcast(head.coalesce(1), max_rows) else None
    max_rows = min(max_rows, BROADCAST_MAX_BYTES // (8 * len(df.columns)))
    head = df.limit(max_rows + 1).toArrow()
    return (
        broadcast(df.sparkSession.createDataFrame(head, df.schema))
        if head.num_rows <= max_rows
        else None
    )


def _get_variable_width_columns(df: DataFrame) -> list[str]:
    fixed_width_types = (NumericType, BooleanType, DateType, TimestampType)
    return [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, fixed_width_types)
    ]


def key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys)


def estimate_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return estimated row counts, keyed by ``key_hash``, for keys that are too large for one task.

    The number of keys is capped at the task count, so any omitted key holds less than one task's fair share
    of rows. Sampling only affects partitioning and never changes a result.
    """
    return dict(
        _estimate_large_keys(df, keys)
        .orderBy(desc("_n_rows"), "_key")
        .take(task_count(df.sparkSession))
    )


def salt_hot_keys(
    df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame | None:
    """Salt each hot key into buckets of about HOT_KEY_ROWS rows, or return None if there are no hot keys.

    The salt column ``lot`` is null for all other rows. Every (key, lot) group is then small enough for one task.
    """
    hot_keys_df = _estimate_large_keys(df, keys)
    hot_keys_df = broadcast_if_small(hot_keys_df) or checkpointed(hot_keys_df).hint(
        "merge"
    )
    if hot_keys_df.isEmpty():
        return None
    salt = pmod(xxhash64(*salt_cols), ceil(col("_n_rows") / HOT_KEY_ROWS))
    return (
        df.withColumn("_key", key_hash(keys))
        .join(hot_keys_df, "_key", "left")
        .select(*df.columns, salt.alias("lot"))
    )


def _estimate_large_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    fraction = min(1.0, HOT_KEY_SIGHTINGS / HOT_KEY_ROWS)
    grouped_sample = (
        df.select(*keys).sample(fraction, seed=1).groupBy(key_hash(keys).alias("_key"))
    )
    estimated_counts = grouped_sample.agg(
        (count("*") / fraction).cast("long").alias("_n_rows")
    )
    return estimated_counts.filter(col("_n_rows") >= HOT_KEY_ROWS)


def hot_keys_from_counts(
    counts_df: DataFrame, keys: Sequence[str], count_col: str
) -> dict[int, int]:
    """Like ``estimate_hot_keys``, but use precomputed row counts per key."""
    hot_keys_df = counts_df.filter(col(count_col) >= HOT_KEY_ROWS).orderBy(
        desc(count_col), *keys
    )
    return dict(
        hot_keys_df.select(key_hash(keys), count_col).take(
            task_count(counts_df.sparkSession)
        )
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    hot_keys: dict[int, int] | None = None,
    n_bytes: int = 0,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` (inner, left, semi or anti), salting each hot key across several tasks.

    ``salt_cols`` names columns that vary within a key. The salt is their hash, so a retried task sends every
    row to the same partition. The key columns of ``df`` are scanned an extra time unless the caller passes
    ``hot_keys`` (see ``estimate_hot_keys``). ``n_bytes`` is the in-memory size of both sides, if known.
    """
    spark = df.sparkSession
    hot_keys = estimate_hot_keys(df, on) if hot_keys is None else hot_keys
    if not hot_keys:
        return repartition_sized(df, on, n_bytes).join(
            repartition_sized(lookup_df, on, n_bytes), list(on), how
        )

    salts = [
        (key, SALTS_PER_TASK * min(task_count(spark), math.ceil(n / HOT_KEY_ROWS)))
        for key, n in hot_keys.items()
    ]
    salt_counts = broadcast(create_local_df(spark, "_key bigint, _salts int", salts))
    n_salts = coalesce("_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.withColumn("_key", key_hash(on)).join(
            salt_counts, "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_salts")

    cast_lookup_df = lookup_df.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in on}
    )
    salted_df = add_salt(df, pmod(xxhash64(*salt_cols), n_salts).cast("int"))
    replicated_df = add_salt(cast_lookup_df, explode(sequence(lit(0), n_salts - 1)))
    keys = [*on, "_salt"]
    return (
        repartition_sized(salted_df, keys, n_bytes)
        .join(repartition_sized(replicated_df, keys, n_bytes), keys, how)
        .drop("_salt")
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join to a lookup table, broadcasting it if it is small enough and falling back to ``salted_join`` otherwise."""
    broadcast_df = broadcast_if_small(lookup_df, max_rows)
    if broadcast_df is None:
        return salted_join(df, lookup_df, on, salt_cols, how)
    return df.join(broadcast_df, list(on), how)


def filter_by_key_bounds(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the existing rows whose keys fall within the min/max bounds of ``incoming_df``.

    Unlike a join, this filter is pushed down to the scan, which can then skip files for other times, runs or exams.
    """
    bounds = incoming_df.agg(*(array(F.min(key), F.max(key)) for key in keys)).first()
    for key, (min_value, max_value) in zip(keys, bounds):
        existing_df = existing_df.filter(
            col(key).between(lit(min_value), lit(max_value))
        )
    return existing_df


def filter_by_incoming_keys(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Return the existing rows whose keys appear in ``incoming_df``. A small load avoids shuffling ``existing_df``."""
    incoming_keys = incoming_df.select(*keys).distinct()
    return lookup_join(
        filter_by_key_bounds(existing_df, incoming_df, keys),
        incoming_keys,
        keys,
        salt_cols,
        "semi",
    )
