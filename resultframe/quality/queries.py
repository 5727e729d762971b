"""Named data quality queries on ``exam_records``. Queries that persist tables write them to ``out``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from resultframe.analytics.grading import GradeScale
from resultframe.functions.records import ticket_column
from resultframe.operators.intervals import find_ticket_islands
from resultframe.quality import identity, students, validation, versions
from resultframe.scraping.runs import ranges_to_runs
from resultframe.sources.tables import split_into_loads, read_repartitioned, read_table
from resultframe.storage.scratch import resolve_output_dir, staged
from resultframe.storage.table_set import TableSet


def validate_records(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Split the archive into clean and quarantine tables, and return the invalid records with their problems."""
    tables = validation.split_by_validity(
        _read_exam_records(spark, data_dir), GradeScale.load(spark, data_dir)
    )
    table_set = TableSet(spark, resolve_output_dir(spark, out)).publish(tables)
    return table_set.read("quarantine").select(
        "seq", "exam_id", ticket_column(), "problems"
    )


def subject_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the subject catalog from the marks, with the most frequent title and credits for each code."""
    return validation.build_subject_catalog(_read_exam_records(spark, data_dir))


def missing_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List students with no mark in a subject for which at least 90% of their class has one."""
    return validation.find_missing_marks(_read_exam_records(spark, data_dir))


def unused_ticket_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse tickets that never had a result into contiguous ranges that later scrapes can skip."""
    return validation.find_unused_ranges(read_table(spark, data_dir, "exam_records"))


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tickets logged more than once in an exam, distinguishing exact duplicates from differing versions."""
    return versions.repeats(_read_exam_records(spark, data_dir))


def shadowed_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List grades omitted from reports because an earlier mark for the same subject takes precedence."""
    return versions.find_shadowed_marks(_read_exam_records(spark, data_dir))


def grade_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List revaluations: grades that changed between consecutive fetches of a result, with the change in points."""
    return versions.find_grade_changes(
        read_table(spark, data_dir, "exam_records"), GradeScale.load(spark, data_dir)
    )


def record_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the archive, in arrival order, into a history table holding every version of each result."""
    history = versions.ResultHistory(spark, resolve_output_dir(spark, out))
    for records in split_into_loads(
        _read_exam_records(spark, data_dir), col("seq")
    ).values():
        history.load(records)
    return history.read()


def student_register(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write one row per student with their current details, exams and latest result."""
    register_df = students.build_student_register(
        read_table(spark, data_dir, "exam_records"),
        read_table(spark, data_dir, "exams"),
    )
    return (
        TableSet(spark, resolve_output_dir(spark, out))
        .publish({"students": register_df})
        .read("students")
    )


def unfetched_results(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Find earlier exams a student must have taken that are missing from the archive, and write backfill scrape runs."""
    missing_df = staged(
        students.find_unfetched_results(
            *(read_table(spark, data_dir, name) for name in ("exam_records", "exams"))
        )
    )
    ranges_df = find_ticket_islands(
        missing_df.selectExpr("exam_id", "bigint(hallticket) AS number"),
        "number",
        ["exam_id"],
    )
    TableSet(spark, resolve_output_dir(spark, out)).publish(
        {"scrape_runs": ranges_to_runs(ranges_df)}
    )
    return missing_df


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tickets whose name, father, gender or course differs between records, with the latest value."""
    return identity.find_identity_conflicts(_read_exam_records(spark, data_dir))


def similar_student_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ticket pairs in the same college whose names are similar enough that they may be the same student."""
    return identity.find_similar_names(_read_exam_records(spark, data_dir))


def link_student_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ticket to the same student's lowest ticket, linking across readmissions and name variants."""
    return identity.resolve_identities(_read_exam_records(spark, data_dir))


def _read_exam_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "exam_records")
