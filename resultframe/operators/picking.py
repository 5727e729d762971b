"""Reduce to one row per key using aggregates, so that each task partially aggregates before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct

SortOrder = Sequence[Column | str]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value_cols: Sequence[str] = (),
    **aggs: Column
) -> DataFrame:
    """Return the first row by ``order`` for each key.

    ``value_cols`` names the columns to keep from that row (default: all). ``aggs`` are computed over all of the
    key's rows.
    """
    return _select_row_per_key(min_by, df, keys, order, value_cols, aggs)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value_cols: Sequence[str] = (),
    **aggs: Column
) -> DataFrame:
    """Like ``first_per_key``, but return the last row."""
    return _select_row_per_key(max_by, df, keys, order, value_cols, aggs)


def aggregate_per_key(
    df: DataFrame, keys: Sequence[str], greatest: Sequence[str] = ()
) -> DataFrame:
    """Group by ``keys`` and sum every other column, or take its maximum if it is listed in ``greatest``."""
    aggs = (
        (F.max if name in greatest else F.sum)(name).alias(name)
        for name in df.columns
        if name not in keys
    )
    return df.groupBy(*keys).agg(*aggs)


def _select_row_per_key(
    select_fn: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value_cols: Sequence[str],
    aggs: dict,
) -> DataFrame:
    selected_cols = value_cols or [
        name for name in df.columns if name not in keys and name not in aggs
    ]
    selected_row = select_fn(struct(*selected_cols), struct(*order)).alias("_row")
    grouped = df.groupBy(*keys).agg(
        selected_row, *(agg.alias(name) for name, agg in aggs.items())
    )
    return grouped.select(*keys, "_row.*", *aggs)
