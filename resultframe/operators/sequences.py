"""Skew-tolerant lag and running aggregates over ordered groups, including groups too large for one task.

Normal groups use plain window functions. Hot groups are range-partitioned into slices of consecutive rows;
each slice has its own window, whose result is combined with an aggregate of the preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from resultframe.operators.joins import estimate_hot_keys, key_hash
from resultframe.session import task_count
from resultframe.storage.scratch import checkpointed

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class GroupOrder:
    """Adds window columns computed from the preceding rows of each row's group."""

    by: Sequence[str]
    order: Sequence[str]
    sliced: bool = False
    descending: bool = False

    def backwards(self) -> "GroupOrder":
        """Return a copy with the sort direction reversed, so that its methods operate on the following rows."""
        return replace(self, descending=not self.descending)

    def previous(self, df: DataFrame, output_col: str, *columns: str) -> DataFrame:
        """Add a struct of ``columns`` from the previous row, or null for the first row of a group."""
        last_by = min_by if self.descending else max_by
        return self._add(
            df,
            output_col,
            struct(*columns),
            look_back=lambda value, window: lag(value).over(window),
            summarise=lambda value: last_by(value, struct(*self.order)),
            combine=coalesce,
        )

    def max_before(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the maximum ``value`` over all preceding rows, or null if none of them has a value."""
        return self._add(
            df,
            output_col,
            value,
            look_back=lambda value, window: F.max(value).over(
                _preceding_rows_frame(window)
            ),
            summarise=F.max,
            combine=greatest,
        )

    def sum_before(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the sum of ``value`` over all preceding rows, or 0 if there are none."""
        return self._add(
            df,
            output_col,
            value,
            look_back=lambda value, window: coalesce(
                F.sum(value).over(_preceding_rows_frame(window)), lit(0)
            ),
            summarise=F.sum,
            combine=lambda within_slice, carry_in: within_slice + carry_in,
        )

    def _add(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        look_back: Callable,
        summarise: Callable,
        combine: Callable,
    ) -> DataFrame:
        if not self.sliced:
            return df.withColumn(
                output_col, look_back(value, self._window(self.by, self.order))
            )
        slice_keys = [*self.by, _SLICE_COLUMN]
        summaries_df = df.groupBy(*slice_keys).agg(summarise(value).alias("_summary"))
        carry_in = look_back(
            col("_summary"), self._window(self.by, [_SLICE_COLUMN])
        ).alias("_handed_in")
        partitioned_df = df.repartitionById(task_count(df.sparkSession), _SLICE_COLUMN)
        # Neither hot groups nor slices outnumber the tasks, so this broadcast has at most two rows per task.
        joined_df = partitioned_df.join(
            broadcast(summaries_df.select(*slice_keys, carry_in)), slice_keys
        )
        within_slice = look_back(value, self._window(slice_keys, self.order))
        return checkpointed(
            joined_df.withColumn(
                output_col, combine(within_slice, col("_handed_in"))
            ).drop("_handed_in")
        )

    def _window(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        direction = desc if self.descending else asc
        return Window.partitionBy(*keys).orderBy(*map(direction, order))


def apply_over_ordered_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, GroupOrder], DataFrame],
) -> DataFrame:
    """Apply ``transform``, which adds columns using the given ``GroupOrder`` and may filter rows.

    ``by`` must not be null and ``order`` must be unique within each group. ``df`` is evaluated more than
    once, so it should be cheap to compute or checkpointed.
    """
    hot_keys = estimate_hot_keys(df, by)
    if not hot_keys:
        return transform(df, GroupOrder(by, order))
    is_hot = key_hash(by).isin(list(hot_keys))
    hot_df = df.filter(is_hot).repartitionByRange(
        task_count(df.sparkSession), *by, *order
    )
    sliced_df = checkpointed(hot_df.withColumn(_SLICE_COLUMN, spark_partition_id()))
    hot_result_df = transform(sliced_df, GroupOrder(by, order, sliced=True)).drop(
        _SLICE_COLUMN
    )
    return transform(df.filter(~is_hot), GroupOrder(by, order)).unionByName(
        hot_result_df
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
