"""Student-level metrics: GPAs, ranks, transcripts and open backlogs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    rank,
    struct,
    upper,
    when,
)

from resultframe.analytics.grading import (
    EXAM_ORDER,
    GradeScale,
    get_graded_marks,
    regular,
    score_marks,
    join_exams,
)
from resultframe.functions.records import has_ticket, ticket_column
from resultframe.functions.text import null_to_empty
from resultframe.functions.tickets import extract_class_code
from resultframe.operators.joins import lookup_join
from resultframe.operators.picking import first_per_key, last_per_key
from resultframe.storage.scratch import checkpointed

_GPA_DECIMALS = 6


def compute_gpas(records: DataFrame, scale: GradeScale) -> DataFrame:
    """Compute each student's credit-weighted GPA per exam, with mark counts and credit totals."""
    return (
        score_marks(records, scale)
        .groupBy("exam_id", "hallticket")
        .agg(
            count("*").alias("n_marks"),
            count("credits").alias("n_usable"),
            count_if(~col("is_pass")).alias("n_failed"),
            coalesce(F.sum("credits"), lit(0.0)).alias("credits_taken"),
            _credits_earned(),
            _weighted_gpa().alias("gpa"),
        )
    )


def ranks(records: DataFrame, scale: GradeScale) -> DataFrame:
    """Compute each student's exam rank, exam percentile and class rank. Ties share a rank."""
    gpas = compute_gpas(records, scale).filter(col("gpa").isNotNull())
    gpas = checkpointed(gpas.select("exam_id", "hallticket", "gpa", _rounded_gpa()))
    ranked = lookup_join(
        gpas, _rank_gpa_values(gpas, ["exam_id"]), ["exam_id", "level"], ["hallticket"]
    )
    # A class has at most 1,000 tickets. Tickets with no class each get their own partition to avoid null-key skew.
    class_window = Window.partitionBy(
        "exam_id", "class_code", when(col("class_code").isNull(), col("hallticket"))
    )
    class_rank = rank().over(class_window.orderBy(desc("level"))).cast("long")
    return ranked.withColumn("class_code", extract_class_code("hallticket")).select(
        "exam_id",
        "hallticket",
        "gpa",
        col("rank").alias("exam_rank"),
        "percentile",
        "class_code",
        when(col("class_code").isNotNull(), class_rank).alias("class_rank"),
    )


def get_top_students_per_course(
    records: DataFrame, scale: GradeScale, exams: DataFrame, max_rank: int = 10
) -> DataFrame:
    """Return the top-ranked students with no failed subjects per course and regular exam, including ties."""
    regular_records = join_exams(
        records.filter(has_ticket()).select("*", ticket_column()), regular(exams)
    )
    details = regular_records.filter(array_size("marks.code") > 0).select(
        "exam_id",
        "hallticket",
        "seq",
        "student.name",
        upper(null_to_empty("student.course")).alias("course"),
    )
    candidates = compute_gpas(regular_records, scale).filter(
        col("gpa").isNotNull() & (col("n_failed") == 0)
    )
    enriched = candidates.join(
        first_per_key(details, ["exam_id", "hallticket"], ["seq"]),
        ["exam_id", "hallticket"],
    )
    enriched = checkpointed(
        enriched.select(
            "exam_id", "hallticket", "course", "name", "gpa", _rounded_gpa()
        )
    )
    top_gpas = _rank_gpa_values(enriched, ["exam_id", "course"]).filter(
        col("rank") <= max_rank
    )
    top_students = lookup_join(
        enriched, top_gpas, ["exam_id", "course", "level"], ["hallticket"]
    )
    return top_students.select(
        "exam_id",
        "hallticket",
        "course",
        "name",
        "gpa",
        col("rank").alias("merit_rank"),
    )


def build_transcripts(
    records: DataFrame, scale: GradeScale, exams: DataFrame
) -> DataFrame:
    """Aggregate each student's results across all exams. A retake replaces the earlier attempt even if its grade is lower."""
    weighted_marks = score_marks(records, scale).filter(col("credits").isNotNull())
    attempts = _repartition_by_student(
        join_exams(weighted_marks, exams, "published_at")
    )
    latest_attempts = last_per_key(
        attempts,
        ["hallticket", "code"],
        EXAM_ORDER,
        ["credits", "points", "is_pass"],
        n_attempts=count("*"),
    )
    return latest_attempts.groupBy("hallticket").agg(
        count("*").alias("n_subjects"),
        count_if(col("n_attempts") > 1).alias("n_retaken"),
        count_if(~col("is_pass")).alias("n_failing"),
        _credits_earned(),
        _weighted_gpa().alias("cgpa"),
    )


def find_open_backlogs(
    records: DataFrame, scale: GradeScale, exams: DataFrame
) -> DataFrame:
    """Find the subjects each student has attempted but never passed. Unknown grades do not count as attempts."""
    attempts = join_exams(get_graded_marks(records, scale), exams, "published_at")
    subject_summaries = attempts.groupBy("hallticket", "code").agg(
        bool_or("is_pass").alias("is_cleared"),
        count("*").alias("n_attempts"),
        F.min(struct(*EXAM_ORDER)).alias("first"),
        F.max(struct(*EXAM_ORDER, "grade")).alias("last"),
    )
    return subject_summaries.filter(~col("is_cleared")).selectExpr(
        "hallticket",
        "code",
        "n_attempts",
        "first.exam_id AS first_exam_id",
        "last.exam_id AS last_exam_id",
        "last.grade AS last_grade",
    )


def _repartition_by_student(marks: DataFrame) -> DataFrame:
    """Repartition by hall ticket so that downstream aggregations share one shuffle.

    Skew is bounded because a student has at most one deduplicated mark per exam and code.
    """
    return marks.repartition("hallticket")


def _credits_earned() -> Column:
    return coalesce(F.sum(when(col("is_pass"), col("credits"))), lit(0.0)).alias(
        "credits_earned"
    )


def _weighted_gpa() -> Column:
    return F.sum(col("credits") * col("points")) / F.sum("credits")


def _rounded_gpa() -> Column:
    """Round the GPA to six decimals so that floating-point summation order cannot break ties."""
    return F.round("gpa", _GPA_DECIMALS).alias("level")


def _rank_gpa_values(gpas: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Compute the rank and percentile of each distinct rounded GPA (``level``).

    Only the distinct values are sorted, and the grade scale bounds their cardinality.
    """
    gpa_counts = gpas.groupBy(*partition_by, "level").count()
    window = Window.partitionBy(*partition_by)
    n_higher = F.sum("count").over(window.orderBy(desc("level"))) - col("count")
    n_total = F.sum("count").over(window)
    return gpa_counts.select(
        *partition_by,
        "level",
        (n_higher + 1).alias("rank"),
        ((n_total - n_higher) / n_total).alias("percentile")
    )
