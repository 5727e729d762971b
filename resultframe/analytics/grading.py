"""Grade scale lookups and deduplication of marks by exam, hall ticket and subject code."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    collect_list,
    explode,
    get,
    lit,
    map_from_entries,
    min_by,
    nullif,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from resultframe.functions.literals import collection_literal
from resultframe.functions.records import has_ticket, is_credit_number, ticket_column
from resultframe.operators.joins import (
    estimate_hot_keys,
    key_hash,
    lookup_join,
    salted_join,
)
from resultframe.operators.sizing import repartition_sized, fits_one_task
from resultframe.sources.tables import read_repartitioned, read_table

INLINE_GRADES = 1_000
# Typical memory footprint of one mark in a hash aggregation.
GROUPED_MARK_BYTES = 200
# Sort keys that order exams chronologically.
EXAM_ORDER = ["published_at", "exam_id"]


class GradeScale:
    """Grade lookups as column expressions, valid on DataFrames prepared with ``attach``.

    A scale with up to INLINE_GRADES entries is inlined in the query plan as map literals. A larger scale is joined,
    and each row receives only the entries for its own grades.
    """

    def __init__(self, scale_df: DataFrame):
        self._table = scale_df
        rows = scale_df.take(INLINE_GRADES + 1)
        self._is_inline = len(rows) <= INLINE_GRADES
        if self._is_inline:
            self._points = collection_literal(
                {row.grade: row.points for row in rows}, "map<string,int>"
            )
            self._passes = collection_literal(
                {row.grade: row.is_pass for row in rows}, "map<string,boolean>"
            )
            self.lowest, self.highest = (
                agg_func((row.points for row in rows), default=0)
                for agg_func in (min, max)
            )
        else:
            self._points = col("_points")
            self._passes = col("_passes")
            self.lowest, self.highest = scale_df.agg(
                F.min("points"), F.max("points")
            ).first()

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Self:
        return cls(read_table(spark, data_dir, "grade_scale"))

    def attach(
        self, df: DataFrame, grades: Column, salt_columns: Sequence[str] = ("seq",)
    ) -> DataFrame:
        """Add the lookup columns for the grades in the array column ``grades``. No-op if the scale is inlined."""
        if self._is_inline:
            return df
        keyed = df.withColumn("_grades", sort_array(array_distinct(grades)))
        lookup_keys = (
            keyed.select("_grades").distinct().withColumn("grade", explode("_grades"))
        )
        map_columns = (
            map_from_entries(collect_list(struct("grade", name)))
            for name in ("points", "is_pass")
        )
        lookups = (
            lookup_join(lookup_keys, self._table, ["grade"], ["_grades"])
            .groupBy("_grades")
            .agg(*map_columns)
        )
        return salted_join(
            keyed,
            lookups.toDF("_grades", "_points", "_passes"),
            ["_grades"],
            salt_columns,
            "left",
        )

    def points(self, grade: Column) -> Column:
        """Return the grade points, or null if the grade is not in the scale."""
        return self._points[grade]

    def is_pass(self, grade: Column) -> Column:
        """Return whether the grade is a pass, or null if it is not in the scale."""
        return self._passes[grade]


def load_records_and_scale(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, GradeScale]:
    return read_repartitioned(spark, data_dir, "exam_records"), GradeScale.load(
        spark, data_dir
    )


def estimate_mark_aggregation_bytes(records: DataFrame) -> int:
    """Estimate the memory required by an aggregation with one group per mark."""
    (n_marks,) = records.agg(F.sum(array_size("marks.code"))).first()
    return (n_marks or 0) * GROUPED_MARK_BYTES


def deduplicate_marks(
    records: DataFrame, scale: GradeScale | None = None, **derived_columns: Column
) -> DataFrame:
    """Return the first mark in log order per exam, hall ticket and code, with ``grade`` and ``derived_columns``.

    Marks with no hall ticket or code are dropped. Duplicates within a record are removed first, so ``seq`` alone
    determines the order and each column can be aggregated separately. This lets Spark prune unused aggregates
    and use hash aggregation instead of sort aggregation when only numeric columns remain.

    Most groups contain a single mark, so map-side partial aggregation would hold a whole file's marks in memory for
    no benefit. On large tables it is only used for hot hall tickets; all other marks are repartitioned first.
    """
    fields = (
        col(f"marks.{field}").alias(f"all_{field}")
        for field in ("code", "grade", "credits")
    )
    mark_arrays = records.filter(has_ticket()).select(
        "seq", "exam_id", ticket_column(), *fields
    )
    marks = mark_arrays.select(
        "*", posexplode_outer("all_code").alias("mark_pos", "code")
    )
    first_occurrences = marks.filter(
        "code != '' AND array_position(all_code, code) = mark_pos + 1"
    ).withColumns(
        {
            "grade": get("all_grade", "mark_pos"),
            "credits": get("all_credits", "mark_pos"),
        }
    )
    value_columns = {"grade": col("grade"), **derived_columns}
    keys = ["hallticket", "exam_id", "code"]
    n_bytes = estimate_mark_aggregation_bytes(records)

    def keep_earliest(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(
                min_by(column, "seq").alias(name)
                for name, column in value_columns.items()
            )
        )

    prepared = (
        scale.attach(first_occurrences, array("grade")) if scale else first_occurrences
    )
    if fits_one_task(n_bytes) or not (
        hot_keys := estimate_hot_keys(mark_arrays, ["hallticket"])
    ):
        return keep_earliest(repartition_sized(prepared, keys, n_bytes))
    is_hot = key_hash(["hallticket"]).isin(list(hot_keys))
    return keep_earliest(
        repartition_sized(prepared.filter(~is_hot), keys, n_bytes)
    ).union(keep_earliest(prepared.filter(is_hot)))


def score_marks(records: DataFrame, scale: GradeScale) -> DataFrame:
    """Return deduplicated marks with ``points`` and ``is_pass``, which are null for unknown grades.

    ``credits`` is null unless the mark counts toward the GPA, which requires a known grade and positive credits.
    """
    grade, credits = col("grade"), col("credits")
    is_weighted = scale.points(grade).isNotNull() & is_credit_number(credits)
    weight = when(is_weighted, nullif(credits.try_cast("double"), lit(0.0)))
    return deduplicate_marks(
        records,
        scale,
        points=scale.points(grade),
        is_pass=scale.is_pass(grade),
        credits=weight,
    )


def get_graded_marks(records: DataFrame, scale: GradeScale) -> DataFrame:
    """Return the deduplicated marks whose grade is in the scale."""
    return score_marks(records, scale).filter(col("points").isNotNull())


def join_exams(df: DataFrame, exams: DataFrame, *columns: str) -> DataFrame:
    """Inner join ``df`` to ``exams`` on ``exam_id``, adding the given exam columns."""
    return lookup_join(
        df, exams.select("exam_id", *columns), ["exam_id"], ["hallticket"]
    )


def regular(exams: DataFrame) -> DataFrame:
    return exams.filter(col("kind") == "regular")
