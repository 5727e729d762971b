"""Cross-subject analysis: grade correlations and frequent itemsets of failed subjects."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from resultframe.analytics.grading import GradeScale, get_graded_marks
from resultframe.operators.cross_products import sum_cross_products
from resultframe.session import create_local_df, task_count
from resultframe.storage.scratch import checkpointed


def compute_subject_correlations(records: DataFrame, scale: GradeScale) -> DataFrame:
    """Compute the co-occurrence count and Pearson correlation of grade points for subject pairs in the same sitting."""
    entry = struct("code", col("points").alias("x"), (col("points") ** 2).alias("xx"))
    sittings = (
        get_graded_marks(records, scale)
        .groupBy("hallticket", "exam_id")
        .agg(collect_list(entry).alias("entries"))
    )
    moments = {
        "n": ("one", "one"),
        "sum_a": ("x", "one"),
        "sum_b": ("one", "x"),
        "sum_aa": ("xx", "one"),
        "sum_bb": ("one", "xx"),
        "sum_ab": ("x", "x"),
    }
    # The sums are integers. Decimal arithmetic keeps their differences exact, so zero variance is exactly 0.
    n, a, b, aa, bb, ab = (col(name).cast("decimal(18,0)") for name in moments)
    scaled_var_a, scaled_var_b, scaled_cov = (
        value.cast("double")
        for value in (n * aa - a * a, n * bb - b * b, n * ab - a * b)
    )
    pairs = sum_cross_products(sittings, **moments).filter(
        col("code_a") != col("code_b")
    )
    return pairs.select(
        "code_a",
        "code_b",
        n.cast("long").alias("n_sittings"),
        try_divide(scaled_cov, sqrt(scaled_var_a * scaled_var_b)).alias("correlation"),
    )


def find_frequent_failure_sets(
    records: DataFrame, scale: GradeScale, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Mine frequent itemsets of two or more failed subject codes with FP-Growth.

    An itemset must occur in at least two sittings and in at least ``min_support`` of the sittings with a failure.
    """
    spark = records.sparkSession
    failed_marks = get_graded_marks(records, scale).filter(~col("is_pass"))
    baskets = failed_marks.groupBy("hallticket", "exam_id").agg(
        collect_list("code").alias("items")
    )
    baskets = checkpointed(baskets.select("items"))
    n_baskets = baskets.count()
    if n_baskets < 2:
        return create_local_df(
            spark, "codes array<string>, n_baskets bigint, support double"
        )

    # Subtract 0.5 from the minimum count so that FPGrowth's internal rounding cannot raise the threshold.
    support_threshold = (max(2, math.ceil(min_support * n_baskets)) - 0.5) / n_baskets
    itemsets = (
        FPGrowth(minSupport=support_threshold, numPartitions=task_count(spark))
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(size("items") >= 2).select(
        sort_array("items").alias("codes"),
        col("freq").alias("n_baskets"),
        (col("freq") / n_baskets).alias("support"),
    )
