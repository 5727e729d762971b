"""Named queries that build report tables from ``exam_records``. Queries that write tables write them to ``out``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, desc, struct

from resultframe.functions.records import mark_count, ticket_column
from resultframe.functions.tickets import parse_ticket_number
from resultframe.operators.joins import lookup_join
from resultframe.operators.positions import with_offset, with_position
from resultframe.reports import changes, headers, marks
from resultframe.reports.headers import COMPACT, DETAILED
from resultframe.reports.single import Report
from resultframe.reports.sizes import estimate_record_bytes
from resultframe.reports.stored import StoredReport
from resultframe.schemas import MARK_FIELDS, STUDENT_FIELDS
from resultframe.session import run_concurrently
from resultframe.sources import logs
from resultframe.sources.tables import read_repartitioned, read_table
from resultframe.storage.scratch import checkpointed, resolve_output_dir


def results_compact(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each record with its student's first grade per subject, and write it with one column per code."""
    return (
        _publish_report(spark, data_dir, out, COMPACT, "results")
        .packed_results()
        .drop("extras")
    )


def results_detailed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each full record with its student's first marks, and write it with three columns per code."""
    return (
        _publish_report(spark, data_dir, out, DETAILED, "results")
        .packed_results()
        .drop("extras")
    )


def grades_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the matrix of first grades by ticket and code, and write it with one column per code."""
    return _publish_report(spark, data_dir, out, COMPACT, "grades").packed_grades()


def marks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per mark with its student's ticket, numbered in arrival order."""
    records = read_table(spark, data_dir, "exam_records").select(
        "seq", struct(ticket_column()).alias("student"), "marks"
    )
    with_offsets = with_offset(
        records, "first_pos", ["seq"], mark_count(), estimate_record_bytes(records)
    )
    exploded = marks.explode_report_marks(with_offsets, "seq", "first_pos")
    return exploded.selectExpr(
        "seq", "mark_pos", "first_pos + mark_pos AS row_pos", "hallticket", *MARK_FIELDS
    )


def raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record in ``log_lines`` as raw JSON, including unknown fields, numbered in log order."""
    records = logs.filter_accepted_lines(
        logs.parse_lines(read_repartitioned(spark, data_dir, "log_lines"))
    )
    numbered = with_position(
        checkpointed(records.select(*logs.LINE_KEY, "json")), "row_pos", logs.LINE_KEY
    )
    return numbered.select(*logs.LINE_KEY, "row_pos", "json")


def write_report(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write all four tables in both layouts, then read them back and count rows, columns and non-empty cells."""
    out = resolve_output_dir(spark, out)
    detailed = Report(
        read_table(spark, data_dir, "exam_records"), ["seq"], DETAILED
    ).with_stored_log()

    def write(report: Report) -> DataFrame:
        return report.publish(
            StoredReport(spark, f"{out}/{report.layout}"), file_format
        ).account()

    return DataFrame.unionByName(
        *run_concurrently(
            spark, partial(write, detailed.as_compact()), partial(write, detailed)
        )
    )


def report_changes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the rows and cells of each exam's report that differ between its first week and its current records."""
    diff = changes.diff_since_first_week(
        read_table(spark, data_dir, "exam_records"),
        read_table(spark, data_dir, "exams"),
    )
    return changes.write_changes_by_college(diff, resolve_output_dir(spark, out)).read(
        "changes"
    )


def code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the marks per subject code and rank the codes by descending frequency."""
    counts = marks.count_marks_by_code(
        read_table(spark, data_dir, "exam_records")
    ).select("code", "n_marks")
    numbered = with_position(counts, "code_pos", [desc("n_marks"), "code"])
    return numbered.withColumn("code_pos", col("code_pos").cast("int"))


def order_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exam's codes in compact report order: common subjects, labs, uncommon subjects."""
    return headers.get_compact_positions(
        read_table(spark, data_dir, "exam_records"), "exam_id"
    )


def order_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full header of each exam's detailed report, with the most frequent subjects first."""
    return headers.get_detailed_positions(
        read_table(spark, data_dir, "exam_records"), "exam_id"
    )


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each exam's records by ticket: numerically if all its tickets are integers, else lexicographically."""
    tickets = read_table(spark, data_dir, "exam_records").select(
        "seq", "exam_id", ticket_column()
    )
    numeric_flags = tickets.groupBy("exam_id").agg(
        bool_and(parse_ticket_number("hallticket").isNotNull()).alias("is_numeric")
    )
    flagged = lookup_join(tickets, numeric_flags, ["exam_id"], ["seq"])
    numbered = with_position(
        flagged,
        "row_pos",
        [*headers.ticket_sort_keys(col("is_numeric")), "seq"],
        ["exam_id"],
    )
    return numbered.select("seq", "exam_id", "hallticket", "is_numeric", "row_pos")


def column_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subject codes that need an escaped column name in a wide report, with the reason."""
    return headers.find_name_collisions(read_table(spark, data_dir, "exam_records"))


def promote_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each archived record to its scalar fields, with the student's ticket as a top-level column."""
    student_cols = (f"student.{field}" for field in STUDENT_FIELDS[1:])
    return read_table(spark, data_dir, "exam_records").select(
        "seq", "exam_id", ticket_column(), *student_cols, "result", "status"
    )


def fill_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened records with nulls replaced by '', for tools that do not support nulls."""
    return promote_key(spark, data_dir).fillna("")


def explode_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per mark with its record, exam and ticket exactly as archived, preserving nulls."""
    return marks.explode_raw_marks(
        read_table(spark, data_dir, "exam_records"), "seq", "exam_id"
    )


def conform_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per mark, unsorted and unnumbered, with missing values normalized to '' as in reports."""
    return marks.explode_report_marks(
        read_table(spark, data_dir, "exam_records"), "seq"
    )


def pivot_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each ticket's first grades to one column per code, with SQL-safe column names."""
    return headers.sanitize_column_names(
        _build_report(spark, data_dir, COMPACT).pivot()
    )


def pivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each ticket's first marks to grade, credits and subject columns per code, with SQL-safe column names."""
    return headers.sanitize_column_names(
        _build_report(spark, data_dir, DETAILED).pivot()
    )


def join_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compact results with one SQL-safe column per code, without writing them."""
    return headers.sanitize_column_names(
        _build_report(spark, data_dir, COMPACT).results()
    )


def _build_report(spark: SparkSession, data_dir: str, layout: str) -> Report:
    return Report(
        read_table(spark, data_dir, "exam_records"), ["seq"], layout, ids=["seq"]
    )


def _publish_report(
    spark: SparkSession, data_dir: str, out: str | None, layout: str, table: str
) -> StoredReport:
    store = StoredReport(spark, resolve_output_dir(spark, out))
    return _build_report(spark, data_dir, layout).publish(
        store, tables=[table], list_subjects=layout == DETAILED
    )
