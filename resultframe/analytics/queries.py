"""Named analytics queries over ``exam_records``, ``grade_scale`` and ``exams``."""

from pyspark.sql import DataFrame, SparkSession

from resultframe.analytics import cohorts, sketches, students, subjects
from resultframe.analytics.grading import load_records_and_scale
from resultframe.sources.tables import read_repartitioned, read_table
from resultframe.storage.scratch import resolve_output_dir
from resultframe.storage.table_set import TableSet


def grade_point_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's credit-weighted grade point average per exam."""
    return students.compute_gpas(*load_records_and_scale(spark, data_dir))


def student_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every student by grade point average, within the exam and within the class."""
    return students.ranks(*load_records_and_scale(spark, data_dir))


def merit_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten ranks per course and regular exam, among students with no failed subjects."""
    return students.get_top_students_per_course(
        *load_records_and_scale(spark, data_dir), read_table(spark, data_dir, "exams")
    )


def cumulative_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each student's cumulative transcript from the latest attempt at each subject."""
    return students.build_transcripts(
        *load_records_and_scale(spark, data_dir), read_table(spark, data_dir, "exams")
    )


def open_backlogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the subjects that each student has failed and not yet passed."""
    return students.find_open_backlogs(
        *load_records_and_scale(spark, data_dir), read_table(spark, data_dir, "exams")
    )


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per exam, subject and grade."""
    return cohorts.compute_grade_distribution(
        read_repartitioned(spark, data_dir, "exam_records")
    )


def result_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass rates by exam, college and course, with subtotals and the grand total."""
    return cohorts.compute_pass_rates(
        read_repartitioned(spark, data_dir, "exam_records")
    )


def retake_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes and dropouts per subject and attempt number."""
    return cohorts.compute_retake_outcomes(
        *load_records_and_scale(spark, data_dir), read_table(spark, data_dir, "exams")
    )


def term_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students by their overall result in consecutive terms, including those who left."""
    return cohorts.compute_term_progression(
        read_repartitioned(spark, data_dir, "exam_records"),
        read_table(spark, data_dir, "exams"),
    )


def college_subject_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag colleges whose failure rate in a subject is significantly above or below the exam-wide rate."""
    return cohorts.find_outlier_colleges(*load_records_and_scale(spark, data_dir))


def subject_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and grade correlation for each pair of subjects."""
    return subjects.compute_subject_correlations(
        *load_records_and_scale(spark, data_dir)
    )


def failed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of subjects frequently failed in the same sitting, whose retakes should not share a date."""
    return subjects.find_frequent_failure_sets(*load_records_and_scale(spark, data_dir))


def approx_student_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch per exam and subject to ``out``, and estimate distinct student counts from them."""
    student_sketches = sketches.build_student_sketches(
        read_repartitioned(spark, data_dir, "exam_records")
    )
    table_set = TableSet(spark, resolve_output_dir(spark, out)).publish(
        {"sketches": student_sketches}
    )
    return sketches.estimate_student_counts(table_set.read("sketches"))


def approx_gpa_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and other percentiles of the grade point average for each exam."""
    return sketches.estimate_gpa_percentiles(grade_point_averages(spark, data_dir))


def approx_frequent_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hall tickets with over 1% of all records, which indicates a cached page served for many requests."""
    return sketches.find_frequent_tickets(read_table(spark, data_dir, "exam_records"))
