"""Approximate aggregations using fixed-size sketches, which avoid shuffling individual hall tickets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    when,
)

from resultframe.functions.literals import collection_literal
from resultframe.functions.records import has_ticket, ticket_column
from resultframe.functions.text import is_filled
from resultframe.reports.marks import explode_raw_marks
from resultframe.storage.scratch import checkpointed

# 2**14 registers give a standard error below 1%.
_HLL_LG_CONFIG_K = 14
GPA_PERCENTILES = (10, 25, 50, 75, 90, 99)


def build_student_sketches(records: DataFrame) -> DataFrame:
    """Compute the exact mark count and a HyperLogLog sketch of hall tickets per exam and subject code."""
    marks = explode_raw_marks(
        records.filter(has_ticket()), "exam_id", fields=["code"]
    ).filter(is_filled("code"))
    return marks.groupBy("exam_id", "code").agg(
        count("*").alias("n_marks"),
        hll_sketch_agg("hallticket", _HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_student_counts(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct students per exam and code, per code, and per exam."""
    grouped = sketches.groupingSets(
        [["exam_id", "code"], ["code"], ["exam_id"]], "exam_id", "code"
    )
    return grouped.agg(
        F.sum("n_marks").alias("n_marks"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_students"),
    )


def estimate_gpa_percentiles(
    gpas: DataFrame, percentiles: Sequence[int] = GPA_PERCENTILES
) -> DataFrame:
    """Estimate the given GPA percentiles for each exam, with a rank error of at most 0.1%."""
    grouped = gpas.dropna(subset=["gpa"]).groupBy("exam_id")
    exam_stats = grouped.agg(
        count("*").alias("n_students"),
        percentile_approx(
            "gpa", [percentile / 100 for percentile in percentiles], accuracy=1_000
        ).alias("cutoff"),
    )
    cutoffs = inline(
        arrays_zip(
            collection_literal(list(percentiles), "array<int>").alias("pct"), "cutoff"
        )
    )
    return exam_stats.select("exam_id", "n_students", cutoffs).select(
        "exam_id", "pct", "n_students", "cutoff"
    )


def find_frequent_tickets(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: hall tickets that account for more than ``min_share`` of all records with a ticket.

    The first pass finds candidates using 2 / ``min_share`` counters, with no false negatives. The second pass
    counts each candidate and groups all other tickets under a single null key.
    """
    tickets = records.filter(has_ticket()).select(ticket_column())
    ((candidates,),) = tickets.freqItems(["hallticket"], min_share / 2).collect()
    candidate_key = when(col("hallticket").isin(candidates), col("hallticket")).alias(
        "hallticket"
    )
    counts = checkpointed(
        tickets.groupBy(candidate_key).agg(count("*").alias("approx_records"))
    )
    counts_with_total = counts.dropna().withColumn(
        "n_total", counts.agg(F.sum("approx_records")).scalar()
    )
    return counts_with_total.filter(col("approx_records") > min_share * col("n_total"))
