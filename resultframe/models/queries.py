"""Named queries that fit a model to ``exam_records`` and apply it."""

from pyspark.sql import DataFrame, SparkSession

from resultframe.analytics.grading import load_records_and_scale
from resultframe.models import effects, predictions, profiles
from resultframe.sources.tables import read_table


def subject_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare subjects by mean points adjusted for student ability; lower is harder."""
    return effects.estimate_difficulty(*load_records_and_scale(spark, data_dir))


def estimate_missing_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the points of every mark, to impute blank, withheld and unreadable grades."""
    return effects.estimate_grades(*load_records_and_scale(spark, data_dir))


def predict_missing_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the overall result from the marks, to impute it where the source page has none."""
    return predictions.predict_results(*load_records_and_scale(spark, data_dir))


def predict_next_term_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each student's risk of failing a subject next term, based on their terms to date."""
    return predictions.predict_failures(
        *load_records_and_scale(spark, data_dir), read_table(spark, data_dir, "exams")
    )


def cluster_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students into five profiles by their mean points in theory subjects and labs."""
    return profiles.cluster_student_profiles(*load_records_and_scale(spark, data_dir))
