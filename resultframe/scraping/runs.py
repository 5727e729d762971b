"""Validate, expand and merge scrape runs. Each run requests one inclusive range of tickets for one exam."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, current_timestamp, lit, when

from resultframe.functions.tickets import parse_canonical_number
from resultframe.operators.intervals import expand_ranges, with_island_start
from resultframe.operators.joins import lookup_join
from resultframe.operators.positions import with_position
from resultframe.operators.sizing import RECORD_BYTES


def range_state() -> Column:
    start = col("start_ticket")
    end = col("end_ticket")
    return (
        when(start <= end, "VALID").when(start > end, "REVERSED").otherwise("NO_BOUND")
    )


def range_length() -> Column:
    return col("end_ticket") - col("start_ticket") + 1


def is_in_range(ticket_col: str) -> Column:
    """Return whether the ticket string exactly matches a ticket in the run's range on the same row."""
    return coalesce(
        parse_canonical_number(ticket_col).between(
            col("start_ticket"), col("end_ticket")
        ),
        lit(False),
    )


def filter_valid_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(col("start_ticket") <= col("end_ticket"))


def refused_runs(runs: DataFrame) -> DataFrame:
    """Return the runs with an invalid range, with a ``reason`` of NO_BOUND or REVERSED."""
    return runs.withColumn("reason", range_state()).filter(col("reason") != "VALID")


def expand_requested_tickets(runs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per valid run and ``requested`` ticket, retaining the run columns in ``keep_cols``."""
    ranges = filter_valid_runs(runs).select(
        "run_id", *keep_cols, "start_ticket", "end_ticket"
    )
    tickets = expand_ranges(ranges, "start_ticket", "end_ticket", "requested")
    return tickets.withColumn("requested", col("requested").cast("string"))


def estimate_request_bytes(runs: DataFrame) -> int:
    """Estimate the total bytes of one record (excluding marks) per requested ticket, without expanding the ranges."""
    lengths = col("end_ticket").cast("double") - col("start_ticket") + 1
    (n_tickets,) = filter_valid_runs(runs).agg(F.sum(lengths)).first()
    return int(n_tickets or 0) * RECORD_BYTES


def filter_requested(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep responses whose ``requested`` ticket is in their run's range, without expanding the ranges."""
    ranges = filter_valid_runs(runs).select("run_id", "start_ticket", "end_ticket")
    with_bounds = lookup_join(responses, ranges, ["run_id"], ["response_id"])
    return with_bounds.filter(is_in_range("requested")).select(*responses.columns)


def ranges_to_runs(ranges: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Convert ranges to runs starting now, with ids above the maximum in ``runs``, or from 1 if it is omitted."""
    next_run_id = 1 if runs is None else runs.agg(F.max("run_id") + 1).scalar()
    numbered = with_position(ranges, "run_id", ["exam_id", "start_ticket"])
    return numbered.withColumns(
        {"run_id": col("run_id") + next_run_id, "started_at": current_timestamp()}
    )


def merge_run_ranges(runs: DataFrame) -> DataFrame:
    """Merge each exam's overlapping and adjacent ranges, and count the redundant lookups caused by overlap."""
    ranges = filter_valid_runs(runs).select(
        "exam_id", "run_id", "start_ticket", "end_ticket"
    )
    islands = with_island_start(
        ranges, ["exam_id"], "start_ticket", "end_ticket", "run_id", gap=1
    )
    merged = islands.groupBy("exam_id", "stretch_start").agg(
        F.max("end_ticket").alias("end_ticket"),
        count("*").alias("n_runs"),
        F.sum(range_length()).alias("n_lookups"),
    )
    return (
        merged.withColumnRenamed("stretch_start", "start_ticket")
        .withColumns(
            {
                "n_tickets": range_length(),
                "n_redundant": col("n_lookups") - range_length(),
            }
        )
        .drop("n_lookups")
    )
