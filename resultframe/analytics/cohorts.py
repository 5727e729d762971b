"""Cohort-level metrics: grade distributions, pass rates, retake outcomes and term-to-term progression."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    first,
    grouping_id,
    lead,
    row_number,
    sqrt,
    try_divide,
    upper,
)

from resultframe.analytics.grading import (
    EXAM_ORDER,
    GradeScale,
    deduplicate_marks,
    get_graded_marks,
    regular,
    join_exams,
)
from resultframe.functions.records import has_ticket, is_placeholder, ticket_column
from resultframe.functions.text import is_filled, null_to_empty
from resultframe.functions.tickets import extract_college_code
from resultframe.operators.joins import lookup_join
from resultframe.operators.picking import first_per_key
from resultframe.storage.scratch import checkpointed


def compute_grade_distribution(records: DataFrame) -> DataFrame:
    """Count students per exam, subject code and grade, including blank and unknown grades."""
    marks = deduplicate_marks(records).fillna("", ["grade"])
    return _with_share(
        marks.groupBy("exam_id", "code", "grade").agg(_student_count()),
        "exam_id",
        "code",
    )


def compute_pass_rates(records: DataFrame) -> DataFrame:
    """Roll up pass rates by exam, college and course. Each student is counted once per exam."""
    sittings = first_per_key(
        _select_valid_records(records, "student.course", "result"),
        ["hallticket", "exam_id"],
        ["seq"],
    )
    enriched = sittings.withColumns(
        {"college": extract_college_code("hallticket"), "course": upper("course")}
    )
    enriched = enriched.fillna("", ["college", "course"])
    rollup_columns = ["exam_id", "college", "course"]
    totals = enriched.rollup(*rollup_columns).agg(
        (len(rollup_columns) - bit_count(grouping_id())).alias("depth"),
        _student_count(),
        count_if(is_filled("result")).alias("n_declared"),
        count_if(upper("result") == "PASSED").alias("n_passed"),
    )
    pass_rate = try_divide("n_passed", "n_declared").alias("pass_rate")
    return totals.select(
        "depth", *rollup_columns, "n_students", "n_declared", "n_passed", pass_rate
    )


def compute_retake_outcomes(
    records: DataFrame, scale: GradeScale, exams: DataFrame
) -> DataFrame:
    """Count attempts, passes and dropouts per subject code and attempt number, with the cumulative pass rate."""
    # A student has at most one attempt per subject code and exam, which bounds the window partition size.
    attempt_window = Window.partitionBy("hallticket", "code").orderBy(*EXAM_ORDER)
    attempts = join_exams(
        get_graded_marks(records, scale), exams, "published_at"
    ).select(
        "code",
        "is_pass",
        row_number().over(attempt_window).alias("attempt_no"),
        count_if("is_pass")
        .over(attempt_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("n_earlier_passes"),
        lead("exam_id").over(attempt_window).isNull().alias("is_last"),
    )
    counts = (
        attempts.filter(col("n_earlier_passes") == 0)
        .groupBy("code", "attempt_no")
        .agg(
            _student_count(),
            count_if("is_pass").alias("n_passed"),
            count_if(~col("is_pass") & col("is_last")).alias("n_not_back"),
        )
    )
    running_window = Window.partitionBy("code").orderBy("attempt_no")
    return counts.withColumn(
        "cleared_share",
        F.sum("n_passed").over(running_window)
        / first("n_students").over(running_window),
    )


def compute_term_progression(records: DataFrame, exams: DataFrame) -> DataFrame:
    """Count students by result in consecutive regular terms. ``next_result`` is null if the next term has no record."""
    regular_records = join_exams(
        _select_valid_records(records, "result"), regular(exams), "term_no"
    )
    term_results = first_per_key(
        regular_records, ["hallticket", "term_no"], ["seq"], ["result"]
    )
    next_term_window = (
        Window.partitionBy("hallticket").orderBy("term_no").rangeBetween(1, 1)
    )
    transitions = term_results.withColumn("result", upper(null_to_empty("result")))
    transitions = transitions.withColumn(
        "next_result", first("result").over(next_term_window)
    )
    return _with_share(
        transitions.groupBy("term_no", "result", "next_result").agg(_student_count()),
        "term_no",
        "result",
    )


def find_outlier_colleges(
    records: DataFrame, scale: GradeScale, min_students: int = 10, min_z: float = 3.0
) -> DataFrame:
    """Find colleges whose subject failure rate is at least ``min_z`` binomial standard deviations from the exam-wide rate."""
    marks = (
        get_graded_marks(records, scale)
        .withColumn("college", extract_college_code("hallticket"))
        .dropna(subset=["college"])
    )
    subject_keys = ["exam_id", "code"]
    college_counts = checkpointed(
        marks.groupBy(*subject_keys, "college").agg(
            _student_count(), count_if(~col("is_pass")).alias("n_failed")
        )
    )
    overall_rates = college_counts.groupBy(*subject_keys).agg(
        (F.sum("n_failed") / F.sum("n_students")).alias("overall_rate")
    )
    joined = lookup_join(
        college_counts.filter(col("n_students") >= min_students),
        overall_rates,
        subject_keys,
        ["college"],
    )
    expected_failures = col("n_students") * col("overall_rate")
    z_score = try_divide(
        col("n_failed") - expected_failures,
        sqrt(expected_failures * (1 - col("overall_rate"))),
    )
    return joined.withColumn("z_score", z_score).filter(
        F.round(F.abs("z_score"), 6) >= min_z
    )


def _select_valid_records(records: DataFrame, *columns: str) -> DataFrame:
    return records.filter(has_ticket() & ~is_placeholder()).select(
        "exam_id", ticket_column(), "seq", *columns
    )


def _student_count() -> Column:
    return count("*").alias("n_students")


def _with_share(counts: DataFrame, *partition_by: str) -> DataFrame:
    return counts.withColumn(
        "share",
        col("n_students") / F.sum("n_students").over(Window.partitionBy(*partition_by)),
    )
