"""Record-level validation and cross-record completeness checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_size,
    bool_and,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    flatten,
    forall,
    lit,
    nullif,
    right,
    size,
    struct,
    when,
)

from resultframe.analytics.grading import GradeScale
from resultframe.functions.records import (
    has_ticket,
    is_credit_number,
    is_lab,
    is_placeholder,
    mark_count,
    ticket_column,
)
from resultframe.functions.text import is_filled, matches_fully
from resultframe.functions.tickets import extract_class_code
from resultframe.operators.intervals import find_ticket_islands
from resultframe.reports.marks import explode_raw_marks
from resultframe.storage.scratch import checkpointed


def problems(scale: GradeScale) -> Column:
    """Return an array of the names of the checks a record fails. Only ticket checks apply to placeholders."""
    codes = F.filter("marks.code", is_filled)
    ticket_checks = {
        "NO_TICKET": ~has_ticket(),
        "BAD_TICKET": has_ticket() & ~matches_fully("student.hallticket", "[0-9]+"),
    }
    content_checks = {
        "NO_NAME": ~is_filled("student.name"),
        "NO_OUTCOME": ~is_filled("result"),
        "NO_MARKS": mark_count() == 0,
        "NO_CODE": array_size(codes) < mark_count(),
        "REPEATED_CODE": array_size(array_distinct(codes)) < array_size(codes),
        "BAD_CREDITS": ~forall("marks.credits", is_credit_number),
        "UNKNOWN_GRADE": exists(
            "marks.grade", lambda grade: scale.points(grade).isNull()
        ),
    }
    checks = {
        **ticket_checks,
        **{name: ~is_placeholder() & failed for name, failed in content_checks.items()},
    }
    return array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )


def split_by_validity(records: DataFrame, scale: GradeScale) -> dict[str, DataFrame]:
    """Split records into ``clean`` and ``quarantine``. Quarantined records have a ``problems`` column."""
    validated = scale.attach(records, col("marks.grade")).select(
        *records.columns, problems(scale).alias("problems")
    )
    is_clean = size("problems") == 0
    return {
        "clean": validated.filter(is_clean).drop("problems"),
        "quarantine": validated.filter(~is_clean),
    }


def build_subject_catalog(records: DataFrame) -> DataFrame:
    """Return each code's most frequent title and credits, the distinct count of each, and its student count."""
    marks = explode_raw_marks(records, fields=["code", "subject", "credits"]).filter(
        is_filled("code")
    )
    variants = marks.groupBy("code", "subject", "credits").count()
    unpivoted = variants.unpivot(
        ["code", "count"], ["subject", "credits"], "field", "value"
    )
    value_counts = unpivoted.groupBy("code", "field", "value").agg(
        F.sum("count").alias("n")
    )

    def has_value(field: str) -> Column:
        return (col("field") == field) & is_filled("value")

    def most_frequent_value(field: str) -> Column:
        return F.min(when(has_value(field), struct(-col("n"), "value")))["value"].alias(
            field
        )

    subject_stats = value_counts.groupBy("code").agg(
        most_frequent_value("subject"),
        most_frequent_value("credits"),
        count_if(has_value("subject")).alias("n_titles"),
        count_if(has_value("credits")).alias("n_credit_values"),
        F.sum(when(col("field") == "subject", col("n"))).alias("n_marks"),
    )
    student_codes = explode_raw_marks(records, fields=["code"]).filter(
        is_filled("code")
    )
    student_counts = student_codes.groupBy("code").agg(
        count_distinct(nullif("hallticket", lit(""))).alias("n_students")
    )
    return subject_stats.join(student_counts, "code").withColumn(
        "is_lab", is_lab(col("code"))
    )


def find_missing_marks(records: DataFrame, expected_percent: int = 90) -> DataFrame:
    """Find students missing a code that at least ``expected_percent`` of their class has in the same exam.

    Each class is collected as a set of three-digit roll numbers, which bounds it to 1,000 elements regardless of
    how often it was fetched.
    """
    marks = explode_raw_marks(
        records.withColumn("class_code", extract_class_code(ticket_column())),
        "exam_id",
        "class_code",
        fields=["code"],
    )
    marks = marks.filter(is_filled("code") & col("class_code").isNotNull())
    rolls_by_code = marks.groupBy("exam_id", "class_code", "code").agg(
        collect_set(right("hallticket", lit(3))).alias("rolls")
    )
    class_rolls = array_distinct(
        flatten(collect_list("rolls").over(Window.partitionBy("exam_id", "class_code")))
    )
    code_coverage = rolls_by_code.withColumn("whole_class", class_rolls).withColumns(
        {
            "class_size": size("whole_class").cast("long"),
            "n_having": size("rolls").cast("long"),
        }
    )
    expected_codes = code_coverage.filter(
        100 * col("n_having") >= expected_percent * col("class_size")
    )
    missing_marks = expected_codes.withColumn(
        "roll", explode(array_except("whole_class", "rolls"))
    )
    hallticket = concat("class_code", "roll").alias("hallticket")
    return missing_marks.select(
        "exam_id", hallticket, "code", "class_code", "class_size", "n_having"
    )


def find_unused_ranges(records: DataFrame) -> DataFrame:
    """Find ranges of consecutive tickets that have only placeholder records."""
    numeric_ticket_records = records.filter(
        matches_fully("student.hallticket", "[1-9][0-9]{0,17}")
    )
    tickets = numeric_ticket_records.groupBy(
        ticket_column().try_cast("long").alias("number")
    ).agg(bool_and(is_placeholder()).alias("is_unused"), count("*").alias("n_records"))
    return find_ticket_islands(
        checkpointed(tickets.filter("is_unused")),
        "number",
        n_placeholders=F.sum("n_records"),
    )
