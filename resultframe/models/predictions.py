"""Predict overall results and next-term failures with MLlib.

Marks have low cardinality, so many students share the same features. Training rows are grouped by features and
label and weighted by their count, which gives the same model from a much smaller table.
"""

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    first,
    get,
    lit,
    size,
    transform,
    try_divide,
    upper,
    when,
)

from resultframe.analytics.grading import (
    GradeScale,
    get_graded_marks,
    regular,
    join_exams,
)
from resultframe.functions.records import has_ticket, is_lab, ticket_column
from resultframe.models.splits import is_held_out, is_train, split
from resultframe.operators.picking import first_per_key
from resultframe.storage.scratch import checkpointed

RESULT_LABELS = ["PASSED", "PROMOTED", "FAILED"]


def predict_results(records: DataFrame, scale: GradeScale) -> DataFrame:
    """Predict each sitting's overall result from the marks of its first graded record, using a decision tree."""
    pass_flags = transform("marks.grade", scale.is_pass)
    points = array_compact(transform("marks.grade", scale.points))
    features = {
        "n_graded": size(points),
        "n_failed": size(F.filter(pass_flags, lambda passed: ~passed)),
        "n_ungraded": size(pass_flags) - size(points),
        "lowest_points": array_min(points),
        "total_points": aggregate(points, lit(0), lambda acc, x: acc + x),
    }
    label = when(upper("result").isin(RESULT_LABELS), upper("result"))
    features_df = scale.attach(records.filter(has_ticket()), col("marks.grade")).select(
        "exam_id",
        ticket_column(),
        "seq",
        label.alias("label"),
        *(value.alias(name) for name, value in features.items())
    )
    sittings = first_per_key(
        features_df.filter(col("n_graded") > 0), ["hallticket", "exam_id"], ["seq"]
    )
    sittings = checkpointed(sittings.withColumn("split", split("label", is_held_out())))

    examples = _build_weighted_examples(
        sittings, features, array_position(lit(RESULT_LABELS), col("label")) - 1
    )
    predicted = lit(None).cast("string")
    if not examples.isEmpty():
        tree = DecisionTreeClassifier(maxDepth=5, weightCol="weight", seed=1).fit(
            examples
        )
        sittings = tree.transform(_assemble_features(sittings, features))
        predicted = get(lit(RESULT_LABELS), col("prediction").cast("int"))
    return sittings.select(
        "exam_id", "hallticket", "label", "split", predicted.alias("predicted")
    )


def predict_failures(
    records: DataFrame, scale: GradeScale, exams: DataFrame
) -> DataFrame:
    """Predict the probability of failing a subject next term, per student and regular term, by logistic regression."""
    marks = join_exams(get_graded_marks(records, scale), regular(exams), "term_no")
    theory_points = when(~is_lab(col("code")), col("points"))
    terms = marks.groupBy("hallticket", "term_no").agg(
        count("*").alias("n"),
        F.sum("points").alias("total"),
        count(theory_points).alias("n_theory"),
        F.sum(theory_points).alias("theory_total"),
        count_if(~col("is_pass")).alias("n_failed"),
    )
    term_window = Window.partitionBy("hallticket").orderBy("term_no")

    def cumulative_mean(sum_col: str, count_col: str) -> Column:
        return try_divide(
            F.sum(sum_col).over(term_window), F.sum(count_col).over(term_window)
        )

    features = {
        "mean_points": F.round(cumulative_mean("total", "n"), 1),
        "theory_points": F.round(
            coalesce(
                cumulative_mean("theory_total", "n_theory"),
                cumulative_mean("total", "n"),
            ),
            1,
        ),
        "failed_share": F.round(cumulative_mean("n_failed", "n"), 1),
    }
    label = first("n_failed").over(term_window.rangeBetween(1, 1)) > 0
    terms = terms.withColumns({"label": label, **features})
    terms = checkpointed(terms.withColumn("split", split("label", is_held_out())))

    examples = _build_weighted_examples(terms, features, col("label"))
    labels = [row.label for row in examples.select("label").distinct().collect()]
    risk = lit(labels[0] if labels else 0.5)
    if len(labels) == 2:
        logistic = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-3, weightCol="weight"
        )
        terms = logistic.fit(examples).transform(_assemble_features(terms, features))
        risk = col("prediction")
    return terms.select("hallticket", "term_no", "label", "split", risk.alias("risk"))


def _assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def _build_weighted_examples(
    df: DataFrame, feature_cols: Sequence[str], label: Column
) -> DataFrame:
    grouped = df.filter(is_train()).groupBy(
        *feature_cols, label.cast("double").alias("label")
    )
    return checkpointed(
        _assemble_features(
            grouped.agg(count("*").cast("double").alias("weight")), feature_cols
        )
    )
