"""Integer range operators: range expansion and gaps-and-islands detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    try_add,
    when,
)

from resultframe.operators.positions import with_position
from resultframe.operators.sequences import GroupOrder, apply_over_ordered_groups
from resultframe.session import task_count

# Ranges are split into progressively smaller blocks, so no row ever holds a large array.
_BLOCK_WIDTHS = (2**44, 2**28, 2**12)


def expand_ranges(
    ranges: DataFrame, low_col: str, high_col: str, output_col: str
) -> DataFrame:
    """Explode each inclusive range into one row per integer, distributing wide ranges across all tasks."""
    other_cols = [
        column for column in ranges.columns if column not in (low_col, high_col)
    ]
    blocks = ranges
    for width in _BLOCK_WIDTHS:
        blocks = blocks.withColumn(
            low_col, explode(sequence(low_col, high_col, lit(width).cast("long")))
        )
        blocks = blocks.withColumn(
            high_col, least(col(high_col), try_add(col(low_col), lit(width - 1)))
        )
    repartitioned = blocks.repartition(
        task_count(ranges.sparkSession), *other_cols, low_col
    )
    return repartitioned.select(
        *other_cols, explode(sequence(low_col, high_col)).alias(output_col)
    )


def with_island_start(
    df: DataFrame,
    group_cols: Sequence[str],
    low_col: str,
    high_col: str,
    id_col: str,
    gap: int,
) -> DataFrame:
    """Add ``stretch_start``, the lower bound of each row's island. Ranges at most ``gap`` apart share an island."""

    def assign_islands(ranges: DataFrame, group: GroupOrder) -> DataFrame:
        ranges = group.max_before(ranges, "_reach", col(high_col))
        is_new_island = col("_reach").isNull() | (
            col(low_col) > try_add(col("_reach"), lit(gap))
        )
        new_island_start = when(is_new_island, col(low_col))
        ranges = group.max_before(ranges, "_opened", new_island_start)
        return ranges.withColumn(
            "stretch_start", coalesce(new_island_start, "_opened")
        ).drop("_reach", "_opened")

    return apply_over_ordered_groups(df, group_cols, [low_col, id_col], assign_islands)


def find_ticket_islands(
    tickets: DataFrame, number_col: str, group_cols: Sequence[str] = (), **aggs: Column
) -> DataFrame:
    """Collapse distinct ticket numbers into islands of consecutive values, computing ``aggs`` for each island."""
    numbered = with_position(tickets, "_position", [number_col], group_cols)
    islands = numbered.groupBy(
        *group_cols, (col(number_col) - col("_position")).alias("_stretch")
    ).agg(
        F.min(number_col).alias("start_ticket"),
        F.max(number_col).alias("end_ticket"),
        count("*").alias("n_tickets"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    return islands.drop("_stretch")
