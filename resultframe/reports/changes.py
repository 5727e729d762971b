"""Diff two versions of a compact report.

A version has one row per result row: ``hallticket``, ``copy_no`` (the 1-based row number within the ticket) and
``cells`` (a map from field name to text). Rows and cells are matched on these keys, so reordering either does not
count as a change.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    create_map,
    lit,
    map_concat,
    map_from_arrays,
    map_keys,
    map_values,
    map_zip_with,
    size,
    sort_array,
    struct,
    transform_keys,
    unix_micros,
    when,
)

from resultframe.functions.literals import collection_literal
from resultframe.functions.records import (
    latest_record_sort_keys,
    has_ticket,
    ticket_column,
)
from resultframe.functions.text import null_to_empty
from resultframe.functions.tickets import extract_college_code
from resultframe.operators.joins import estimate_hot_keys, lookup_join, salted_join
from resultframe.operators.picking import last_per_key
from resultframe.operators.positions import with_position
from resultframe.operators.sizing import repartition_sized
from resultframe.reports.marks import ticket_marks
from resultframe.reports.sizes import estimate_record_bytes
from resultframe.reports.stored import StoredReport
from resultframe.storage.scratch import staged
from resultframe.storage.table_set import TableSet

_WEEK_MICROS = 7 * 24 * 3_600 * 10**6


def diff_since_first_week(records: DataFrame, exams: DataFrame) -> DataFrame:
    """Diff each exam's report as of seven days after publication against one built from each student's latest record."""
    dated_records = lookup_join(
        records, exams.select("exam_id", "published_at"), ["exam_id"], ["seq"]
    )
    first_week_records = dated_records.filter(
        unix_micros("fetched_at") < unix_micros("published_at") + _WEEK_MICROS
    )
    student = struct(ticket_column(), "student.name", "student.father")
    marks = arrays_zip(
        col("marks.code").alias("code"), col("marks.grade").alias("grade")
    )
    projected = records.filter(has_ticket()).withColumns(
        {"hallticket": ticket_column(), "student": student, "marks": marks}
    )
    latest_records = last_per_key(
        projected,
        ["hallticket", "exam_id"],
        latest_record_sort_keys(),
        ["seq", "student", "marks", "result"],
    )
    n_bytes = estimate_record_bytes(records)
    return diff_versions(
        _build_exam_versions(first_week_records, n_bytes),
        _build_exam_versions(staged(latest_records), n_bytes),
        ["exam_id"],
    )


def read_report_version(
    report: StoredReport, published: dict | None = None
) -> DataFrame:
    """Read a stored compact report as a version. Pass ``published`` to read an earlier refresh of a live report."""
    published = published or report.published()
    grades = map_from_arrays(
        collection_literal(published["codes"], "array<string>"), "grades"
    )
    rows = report.packed_results(published).select(
        "hallticket", "row_pos", _cells(grades)
    )
    return _with_copy_number(rows, "row_pos")


def diff_versions(old: DataFrame, new: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each ADDED, REMOVED or CHANGED row with its ``college`` and its differing ``cells``, sorted by field."""

    def build_cell_diff(field: Column, old_value: Column, new_value: Column) -> Column:
        return struct(
            field.alias("field"),
            null_to_empty(old_value).alias("old_value"),
            null_to_empty(new_value).alias("new_value"),
        )

    join_keys = [*by, "hallticket", "copy_no"]
    joined = old.withColumnRenamed("cells", "old").join(
        new.withColumnRenamed("cells", "new"), join_keys, "full"
    )
    cell_diffs = map_values(
        map_zip_with(
            coalesce("old", create_map()),
            coalesce("new", create_map()),
            build_cell_diff,
        )
    )
    changed_cells = sort_array(
        F.filter(cell_diffs, lambda cell: cell["old_value"] != cell["new_value"])
    )
    change_type = (
        when(col("old").isNull(), "ADDED")
        .when(col("new").isNull(), "REMOVED")
        .otherwise("CHANGED")
    )
    college = null_to_empty(extract_college_code("hallticket"))
    row_diffs = joined.select(
        *join_keys,
        college.alias("college"),
        change_type.alias("change"),
        changed_cells.alias("cells"),
    )
    return row_diffs.filter((col("change") != "CHANGED") | (size("cells") > 0))


def write_changes_by_college(changes: DataFrame, output_path: str) -> TableSet:
    """Write ``changes`` sorted by college, so that queries filtering on one college can skip the other files."""
    sorted_changes = changes.orderBy(
        "college", *changes.columns[: changes.columns.index("college")]
    )
    return TableSet(changes.sparkSession, output_path).publish(
        {"changes": sorted_changes}
    )


def _build_exam_versions(records: DataFrame, n_bytes: int) -> DataFrame:
    """Build a report version for each exam.

    Rows are numbered before their cells are added. A null ticket is numbered as '' but matches no grades.
    """
    tickets = ticket_marks(records, ["seq"], ["grade"], ["exam_id"])
    grades = map_from_arrays(
        map_keys("first_marks"), map_values("first_marks")["grade"]
    )
    ticket_grades = tickets.select(
        "exam_id", col("hallticket").alias("own"), grades.alias("grades")
    )
    flattened = records.select(
        "exam_id",
        "seq",
        ticket_column().alias("own"),
        "student.name",
        "student.father",
        "result",
    )
    numbered = _with_copy_number(
        flattened.withColumn("hallticket", null_to_empty("own")), "seq", "exam_id"
    )
    join_keys = ["exam_id", "own"]
    with_grades = salted_join(
        numbered,
        ticket_grades,
        join_keys,
        ["copy_no"],
        "left",
        estimate_hot_keys(flattened, join_keys),
        n_bytes,
    )
    version = with_grades.select(
        "exam_id", "hallticket", "copy_no", _cells(coalesce("grades", create_map()))
    )
    return repartition_sized(version, ["exam_id", "hallticket", "copy_no"], n_bytes)


def _cells(grades: Column) -> Column:
    fixed_cells = map_from_arrays(
        lit(["student.name", "student.father", "result"]),
        array("name", "father", "result"),
    )
    return map_concat(
        fixed_cells, transform_keys(grades, lambda code, _: concat(lit("grade_"), code))
    ).alias("cells")


def _with_copy_number(df: DataFrame, order_col: str, *by: str) -> DataFrame:
    numbered = with_position(df, "copy_no", [order_col], [*by, "hallticket"])
    return numbered.withColumn("copy_no", col("copy_no") + 1).drop(order_col)
