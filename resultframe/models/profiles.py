"""Cluster students by their performance in theory subjects and labs."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, avg, col, count, lit, when

from resultframe.analytics.grading import GradeScale, get_graded_marks
from resultframe.functions.records import is_lab
from resultframe.storage.scratch import checkpointed

_FEATURE_COLUMNS = ["theory_points", "lab_points"]


def cluster_student_profiles(
    records: DataFrame, scale: GradeScale, n_profiles: int = 5
) -> DataFrame:
    """Run k-means on students with both theory and lab marks, numbering the clusters from weakest to strongest.

    The model is fitted to the distinct pairs of means, each weighted by its number of students.
    """
    is_lab_subject = is_lab(col("code"))
    means = (
        get_graded_marks(records, scale)
        .groupBy("hallticket")
        .agg(
            avg(when(~is_lab_subject, col("points"))).alias("theory_points"),
            avg(when(is_lab_subject, col("points"))).alias("lab_points"),
        )
    )
    students = checkpointed(means.dropna())
    assembler = VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features")
    examples = checkpointed(
        assembler.transform(
            students.groupBy(*_FEATURE_COLUMNS).agg(
                count("*").cast("double").alias("weight")
            )
        )
    )
    if examples.count() < 2:
        return students.withColumn("cluster_no", lit(0))

    model = KMeans(k=n_profiles, weightCol="weight", maxIter=100, tol=0.01, seed=1).fit(
        examples
    )
    centroid_scores = [float(centroid.sum()) for centroid in model.clusterCenters()]
    clusters_by_score = sorted(
        range(len(centroid_scores)), key=centroid_scores.__getitem__
    )
    cluster_no = (array_position(lit(clusters_by_score), col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(assembler.transform(students)).select(
        *students.columns, cluster_no.alias("cluster_no")
    )
