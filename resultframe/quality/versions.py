"""Analyze repeated fetches of a student's result: duplicates, shadowed grades, revaluations and version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    when,
)

from resultframe.analytics.grading import GradeScale
from resultframe.functions.records import (
    content_digest,
    has_ticket,
    is_placeholder,
    ticket_column,
)
from resultframe.functions.text import is_filled, null_to_empty
from resultframe.operators.joins import salted_join, filter_by_incoming_keys
from resultframe.operators.picking import first_per_key, last_per_key
from resultframe.operators.sequences import GroupOrder, apply_over_ordered_groups
from resultframe.reports.marks import explode_report_marks
from resultframe.storage.loaded_table import AppendTable, MergeTable
from resultframe.storage.scratch import checkpointed

SITTING_KEY = ["hallticket", "exam_id"]
FETCH_ORDER = ["fetched_at", "seq"]


def repeats(records: DataFrame) -> DataFrame:
    """Find tickets with multiple records in an exam and count their distinct non-placeholder versions."""
    content_hash = when(~is_placeholder(), content_digest()).alias("content")
    hashed_records = records.filter(has_ticket()).select(
        "exam_id", ticket_column(), content_hash, "seq"
    )
    versions = hashed_records.groupBy(*SITTING_KEY, "content").agg(
        count("*").alias("n"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    ticket_stats = versions.groupBy("exam_id", "hallticket").agg(
        F.sum("n").alias("n_records"),
        F.sum(when(col("content").isNull(), col("n")).otherwise(0)).alias(
            "n_placeholders"
        ),
        count("content").alias("n_versions"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    )
    return ticket_stats.filter(col("n_records") > 1)


def find_shadowed_marks(records: DataFrame) -> DataFrame:
    """Find marks whose grade differs from the first grade for their ticket and code, the only one reports show."""
    marks = explode_report_marks(records, "seq", "exam_id", fields=["code", "grade"])
    key_cols = ["hallticket", "code"]
    earliest_marks = first_per_key(
        marks,
        key_cols,
        ["seq", "mark_pos"],
        ["seq", "grade", "exam_id"],
        differs=F.min("grade") != F.max("grade"),
    )
    reported_marks = (
        earliest_marks.filter("differs")
        .drop("differs")
        .toDF(*key_cols, "shown_seq", "shown_grade", "shown_exam")
    )
    shadowed_marks = salted_join(marks, reported_marks, key_cols, ["seq"]).filter(
        col("grade") != col("shown_grade")
    )
    same_exam = "exam_id = shown_exam AS same_exam"
    return shadowed_marks.selectExpr(
        "seq",
        "mark_pos",
        *key_cols,
        "grade AS hidden_grade",
        "shown_seq",
        "shown_grade",
        same_exam,
    )


def find_grade_changes(records: DataFrame, scale: GradeScale) -> DataFrame:
    """Find grades that changed since the previous fetch of the same exam, ticket and code."""
    grades = arrays_zip(
        col("marks.code").alias("code"), col("marks.grade").alias("grade")
    )
    fetches = records.filter(has_ticket()).select(
        "exam_id", ticket_column(), *FETCH_ORDER, grades.alias("grades")
    )

    def drop_unchanged_fetches(df: DataFrame, sitting_order: GroupOrder) -> DataFrame:
        with_previous = sitting_order.previous(df, "before", "grades")
        return with_previous.filter(
            ~col("grades").eqNullSafe(col("before.grades"))
        ).drop("before")

    def filter_changed_grades(df: DataFrame, subject_order: GroupOrder) -> DataFrame:
        return subject_order.previous(df, "before", "grade").filter(
            col("grade") != col("before.grade")
        )

    # Consecutive duplicate fetches cannot change a grade, so drop them before exploding the marks.
    deduplicated_fetches = checkpointed(
        apply_over_ordered_groups(
            fetches, SITTING_KEY, FETCH_ORDER, drop_unchanged_fetches
        )
    )
    exploded = deduplicated_fetches.select(
        "*", posexplode("grades").alias("mark_pos", "mark")
    )
    is_first_of_code = (
        array_position("grades.code", col("mark.code")) == col("mark_pos") + 1
    )
    marks = exploded.filter(is_filled("mark.code") & is_first_of_code).select(
        *SITTING_KEY,
        *FETCH_ORDER,
        "mark.code",
        null_to_empty("mark.grade").alias("grade"),
    )
    old_grade = col("before.grade")
    new_grade = col("grade")
    changed_marks = apply_over_ordered_groups(
        marks, [*SITTING_KEY, "code"], FETCH_ORDER, filter_changed_grades
    )
    return scale.attach(changed_marks, array(old_grade, new_grade)).select(
        "seq",
        "code",
        "exam_id",
        "hallticket",
        "fetched_at",
        old_grade.alias("old_grade"),
        new_grade.alias("new_grade"),
        (scale.points(new_grade) - scale.points(old_grade)).alias("points_change"),
    )


class ResultHistory:
    """SCD Type 2 history of each student's result per exam, with the period in which the site showed each version.

    ``fetches`` stores a content hash of every record. Each load recomputes only the affected sittings (ticket and
    exam pairs), so late-arriving records are ordered correctly among the stored ones.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.fetches = AppendTable(
            spark,
            f"{out}/fetches",
            "exam_id bigint, hallticket string, fetched_at timestamp, seq bigint, content binary, result string",
        )
        # Adding fetches never reduces the version count, so upserting by version number leaves no stale rows.
        self._versions = MergeTable(
            spark,
            f"{out}/versions",
            "exam_id bigint, hallticket string, version_no int, first_seq bigint, valid_from timestamp, "
            "valid_to timestamp, n_fetches bigint, result string, revision int",
            lambda df: last_per_key(df, [*SITTING_KEY, "version_no"], ["revision"]),
        )

    def load(self, records: DataFrame) -> None:
        """Ingest new records and complete any interrupted load."""
        real_records = records.filter(has_ticket() & ~is_placeholder())
        hashed_records = real_records.select(
            "exam_id",
            ticket_column(),
            *FETCH_ORDER,
            content_digest().alias("content"),
            "result",
        )
        self.fetches.add_unseen(hashed_records, "seq")
        for load in self.fetches.loads_missing_from(self._versions):
            fetches = self.fetches.read()
            revision = len(self._versions.loads())
            if revision:
                fetches = checkpointed(
                    filter_by_incoming_keys(
                        fetches, self.fetches.read_load(load), SITTING_KEY, ["seq"]
                    )
                )
            self._versions.add(
                load, build_versions(fetches).withColumn("revision", lit(revision))
            )

    def read(self) -> DataFrame:
        return self._versions.read().drop("revision")


def build_versions(fetches: DataFrame) -> DataFrame:
    """Collapse consecutive fetches of a sitting with equal ``content`` into numbered versions."""

    def collapse_fetches(df: DataFrame, sitting_order: GroupOrder) -> DataFrame:
        df = sitting_order.previous(df, "before", "content")
        df = sitting_order.backwards().sum_before(df, "n_later", lit(1))
        version_starts = df.filter(
            ~col("content").eqNullSafe(col("before.content"))
        ).drop("before", "content")
        version_starts = sitting_order.backwards().previous(
            version_starts, "next", "fetched_at", "n_later"
        )
        return sitting_order.sum_before(version_starts, "n_earlier_versions", lit(1))

    return apply_over_ordered_groups(
        fetches, SITTING_KEY, FETCH_ORDER, collapse_fetches
    ).select(
        "exam_id",
        "hallticket",
        (col("n_earlier_versions") + 1).cast("int").alias("version_no"),
        col("seq").alias("first_seq"),
        col("fetched_at").alias("valid_from"),
        col("next.fetched_at").alias("valid_to"),
        (col("n_later") - coalesce("next.n_later", lit(-1))).alias("n_fetches"),
        "result",
    )
