"""Build the student register and find results that a student's records imply but the archive is missing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    last,
    max_by,
    sort_array,
    struct,
    when,
)

from resultframe.analytics.grading import EXAM_ORDER
from resultframe.functions.records import has_ticket, is_placeholder, ticket_column
from resultframe.functions.text import is_filled, matches_fully
from resultframe.operators.joins import lookup_join
from resultframe.quality.identity import IDENTITY_FIELDS
from resultframe.storage.scratch import staged


def build_student_register(records: DataFrame, exams: DataFrame) -> DataFrame:
    """Return one row per ticket with its latest non-empty identity fields, ordered exam IDs and latest result.

    Records are ordered by exam date first, so refetching an old exam never overwrites a later correction.
    """
    real_records = records.filter(has_ticket() & ~is_placeholder()).select(
        "student.*", "exam_id", "fetched_at", "seq", "result"
    )
    dated_records = lookup_join(
        real_records, exams.select(*EXAM_ORDER), ["exam_id"], ["seq"], "left"
    )
    sort_key = struct(*EXAM_ORDER, "fetched_at", "seq")
    return dated_records.groupBy("hallticket").agg(
        *(
            max_by(name, when(is_filled(name), sort_key)).alias(name)
            for name in IDENTITY_FIELDS
        ),
        sort_array(collect_set(struct(*EXAM_ORDER)))["exam_id"].alias("exam_ids"),
        max_by("result", sort_key).alias("last_result"),
    )


def find_unfetched_results(records: DataFrame, exams: DataFrame) -> DataFrame:
    """Return (exam, ticket) pairs with no record that are implied by a non-placeholder record of a later exam.

    ``seen_exam_id`` is the earliest exam that implies the missing record.
    """
    fetchable_records = records.filter(
        matches_fully("student.hallticket", "[1-9][0-9]{0,17}")
    )
    sittings = staged(
        fetchable_records.groupBy("exam_id", ticket_column()).agg(
            bool_or(~is_placeholder()).alias("is_real")
        )
    )
    implied_sittings = lookup_join(
        sittings.filter("is_real"),
        _get_ancestor_exams(exams),
        ["exam_id"],
        ["hallticket"],
    )
    expected_sittings = implied_sittings.groupBy("earlier_id", "hallticket").agg(
        F.min(struct(*EXAM_ORDER))["exam_id"]
    )
    return expected_sittings.toDF("exam_id", "hallticket", "seen_exam_id").join(
        sittings, ["exam_id", "hallticket"], "anti"
    )


def _get_ancestor_exams(exams: DataFrame) -> DataFrame:
    """Return the transitive closure of exam predecessors, with one row per exam and ancestor ``earlier_id``.

    Each iteration doubles the path length covered.
    """
    closure = staged(_get_predecessor_exams(exams))
    previous_count = 0
    while (edge_count := closure.count()) > previous_count:
        next_hops = closure.selectExpr("exam_id AS earlier_id", "earlier_id AS next_id")
        extended_paths = closure.join(next_hops, "earlier_id").select(
            *EXAM_ORDER, "next_id"
        )
        closure = staged(closure.union(extended_paths).distinct())
        previous_count = edge_count
    return closure


def _get_predecessor_exams(exams: DataFrame) -> DataFrame:
    """Return each exam's latest preceding regular exam as ``earlier_id``.

    The predecessor comes from the previous term for a regular exam, and from the same term for a resit.
    """
    is_regular = col("kind") == "regular"
    term = col("term_no").cast("long")
    candidates = exams.filter(is_regular).select(
        *EXAM_ORDER, term.alias("term"), col("exam_id").alias("offered")
    )
    lookup_rows = exams.select(
        *EXAM_ORDER, (term - is_regular.cast("long")).alias("term")
    )
    latest_candidate = last("offered", ignorenulls=True).over(
        Window.partitionBy("term").orderBy(*EXAM_ORDER)
    )
    forward_filled = candidates.unionByName(
        lookup_rows, allowMissingColumns=True
    ).withColumn("earlier_id", latest_candidate)
    return forward_filled.filter("offered IS NULL AND earlier_id IS NOT NULL").select(
        *EXAM_ORDER, "earlier_id"
    )
