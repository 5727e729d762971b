"""An additive model of marks: points = overall mean + student ability + subject ease.

The model minimises squared error with an L2 (ridge) penalty on abilities and eases. Given the eases, each ability has
a closed form, and substituting it leaves one linear equation per subject code. The system is solved by preconditioned
conjugate gradient, with one pass over the marks per iteration and each block of codes solved exactly within a task.
It converges in one iteration if all codes fit in one block, and scales to any number of codes.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from resultframe.analytics.grading import (
    GradeScale,
    get_graded_marks,
    estimate_mark_aggregation_bytes,
    score_marks,
)
from resultframe.functions.records import is_lab
from resultframe.models.splits import is_held_out, is_train, split
from resultframe.operators.cross_products import sum_cross_products
from resultframe.operators.joins import lookup_join
from resultframe.operators.linear_systems import (
    build_block_preconditioner,
    conjugate_gradient,
)
from resultframe.operators.sizing import MARK_BYTES, repartition_sized
from resultframe.storage.scratch import checkpointed, staged

RIDGE_PENALTY = 1.0
CODES_PER_BLOCK = 1_024
_TOLERANCE = 1e-10
# Shrinkage for a student's lab or theory bias: the number of marks at which the observed bias gets half weight.
_BIAS_PENALTY = 3.0


@dataclass(frozen=True)
class SubjectEffects:
    """Fitted parameters: the overall ``mean`` and the ``eases`` DataFrame with columns ``code`` and ``ease``."""

    mean: float
    eases: DataFrame


def aggregate_subject_points(marks: DataFrame) -> DataFrame:
    """Return the count ``n`` and ``total`` points of graded marks per hall ticket and subject code."""
    return marks.groupBy("hallticket", "code").agg(
        count("*").alias("n"), F.sum("points").alias("total")
    )


def fit_effects(totals: DataFrame) -> SubjectEffects:
    """Fit the model to the output of ``aggregate_subject_points``."""
    n_bytes = totals.count() * MARK_BYTES

    def repartition_by_student(df: DataFrame) -> DataFrame:
        return repartition_sized(df, ["hallticket"], n_bytes)

    students = (
        repartition_by_student(totals)
        .groupBy("hallticket")
        .agg(
            collect_list(struct("code", "n", "total")).alias("subjects"),
            (F.sum("n") + RIDGE_PENALTY).alias("weight"),
            F.sum("total").alias("all_points"),
        )
    )
    marks = students.select("hallticket", "weight", "all_points", inline("subjects"))
    marks = staged(marks.withColumn("share", col("n") / col("weight")))
    mean, n_codes = marks.agg(
        try_divide(F.sum("total"), F.sum("n")), count_distinct("code")
    ).first()
    mean = mean or 0.0
    n_blocks = math.ceil(n_codes / CODES_PER_BLOCK) or 1

    def block_id(code_col: str) -> Column:
        return pmod(xxhash64(code_col), lit(n_blocks))

    def aggregate_by_code(df: DataFrame, agg_expr: Column) -> DataFrame:
        return df.groupBy(col("code").alias("key")).agg(agg_expr.alias("value"))

    def matvec(eases: DataFrame) -> DataFrame:
        joined = repartition_by_student(
            lookup_join(marks, eases.toDF("code", "ease"), ["code"], ["hallticket"])
        )
        # Each student has one row per code, which bounds the window partition size.
        summed = joined.withColumn(
            "all_ease",
            F.sum(col("n") * col("ease")).over(Window.partitionBy("hallticket")),
        )
        return aggregate_by_code(
            summed,
            expr("sum(n * ease - share * all_ease)") + RIDGE_PENALTY * first("ease"),
        )

    entries = collect_list(struct("code", "n", "share")).alias("entries")
    block_entries = (
        repartition_by_student(marks)
        .groupBy("hallticket", block_id("code"))
        .agg(entries)
    )
    coupling = sum_cross_products(block_entries, value=("share", "n"))
    diagonal = aggregate_by_code(marks, F.sum("n") + RIDGE_PENALTY).selectExpr(
        "key AS key_a", "key AS key_b", "value"
    )
    block_coefficients = staged(
        diagonal.union(coupling.selectExpr("code_a", "code_b", "-value"))
    )
    rhs = aggregate_by_code(
        marks,
        F.sum(col("total") - col("share") * (col("all_points") + mean * RIDGE_PENALTY)),
    )
    eases = conjugate_gradient(
        rhs,
        matvec,
        build_block_preconditioner(block_coefficients, block_id),
        _TOLERANCE,
    )
    return SubjectEffects(mean, eases.toDF("code", "ease"))


def estimate_difficulty(records: DataFrame, scale: GradeScale) -> DataFrame:
    """Return each subject code's raw mean points and the expected points for a student of average ability."""
    marks = repartition_sized(
        get_graded_marks(records, scale),
        ["hallticket", "code"],
        estimate_mark_aggregation_bytes(records),
    )
    totals = checkpointed(aggregate_subject_points(marks))
    effects = fit_effects(totals)
    raw_means = totals.groupBy("code").agg(
        F.sum("n").alias("n_marks"), (F.sum("total") / F.sum("n")).alias("mean_points")
    )
    return (
        raw_means.join(effects.eases, "code")
        .withColumn("adjusted_points", effects.mean + col("ease"))
        .drop("ease")
    )


def estimate_grades(records: DataFrame, scale: GradeScale) -> DataFrame:
    """Estimate the points of every counted mark from the subject's ease and the student's other marks.

    For each held-out student, one graded mark per exam is excluded from training and used to measure the error.
    """
    # Each student has at most one counted mark per exam and code, which bounds the window partition sizes.
    student_window = Window.partitionBy("hallticket")
    sitting_window = Window.partitionBy("hallticket", "exam_id")
    subject_type_window = Window.partitionBy("hallticket", is_lab(col("code")))

    lowest_graded_code = F.min(when(col("points").isNotNull(), col("code"))).over(
        sitting_window
    )
    is_test = is_held_out() & (col("code") == lowest_graded_code)
    marks = (
        score_marks(records, scale)
        .select("exam_id", "hallticket", "code", "points")
        .repartition("hallticket")
    )
    marks = checkpointed(marks.withColumn("split", split("points", is_test)))
    effects = fit_effects(aggregate_subject_points(marks.filter(is_train())))

    def correct_bias(window: WindowSpec, penalty: float) -> Column:
        residual = when(is_train(), col("points") - col("estimate"))
        return col("estimate") + coalesce(F.sum(residual).over(window), lit(0)) / (
            count(residual).over(window) + penalty
        )

    clamped_estimate = greatest(
        lit(scale.lowest), least(lit(scale.highest), "estimate")
    )
    return (
        lookup_join(marks, effects.eases, ["code"], ["hallticket"], "left")
        .withColumn("estimate", effects.mean + coalesce("ease", lit(0)))
        .withColumn("estimate", correct_bias(student_window, RIDGE_PENALTY))
        .withColumn("estimate", correct_bias(subject_type_window, _BIAS_PENALTY))
        .select(*marks.columns, clamped_estimate.alias("estimate"))
    )
