"""Column expressions for records with student, marks, result and status columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    from_json,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from resultframe.functions.text import is_filled, matches_fully
from resultframe.schemas import MARKS_TYPE, NO_RESULT, STUDENT_FIELDS

LAB_MARKER = "LAB"


def ticket_column() -> Column:
    """Return the student's hall ticket as a top-level column."""
    return col("student.hallticket").alias("hallticket")


def has_ticket() -> Column:
    return is_filled("student.hallticket")


def is_placeholder() -> Column:
    return col("status").eqNullSafe(NO_RESULT)


def latest_record_sort_keys() -> list[Column]:
    """Return sort keys that put a student's current record last: placeholders first, then by fetch time and ``seq``."""
    return [~is_placeholder(), col("fetched_at"), col("seq")]


def is_lab(code: Column) -> Column:
    return code.contains(LAB_MARKER)


def empty_marks() -> Column:
    return array().cast(MARKS_TYPE)


def mark_count() -> Column:
    return coalesce(array_size("marks"), lit(0))


def is_credit_number(credits: Column | str) -> Column:
    """Return whether ``credits`` is an unsigned integer or decimal string."""
    return matches_fully(credits, r"[0-9]+(?:\.[0-9]+)?")


def placeholder_student(ticket_col: str) -> Column:
    """Build a student struct with the requested hall ticket and all other fields null."""
    null_fields = (
        lit(None).cast("string").alias(field) for field in STUDENT_FIELDS[1:]
    )
    return struct(col(ticket_col).alias("hallticket"), *null_fields)


def content_digest() -> Column:
    """Return the SHA-256 of student, marks and result, so versions can be compared without shuffling full records."""
    return unhex(sha2(to_json(struct("student", "marks", "result")), 256))


def record_to_json(*lineage_cols: str) -> Column:
    """Serialise the record as one line of JSON, with any ``lineage_cols`` as trailing fields.

    Nulls are written explicitly, except for a null status and the null student fields of a placeholder.
    """

    def to_json_line(student: Column, *status_cols: str) -> Column:
        record = struct(
            student.alias("student"), "marks", "result", *status_cols, *lineage_cols
        )
        return to_json(record, {"ignoreNullFields": "false"})

    student = col("student")
    non_null_fields = from_json(
        to_json(student, {"ignoreNullFields": "true"}), "map<string,string>"
    )
    return (
        when(col("status").isNull(), to_json_line(student))
        .when(is_placeholder(), to_json_line(non_null_fields, "status"))
        .otherwise(to_json_line(student, "status"))
    )
