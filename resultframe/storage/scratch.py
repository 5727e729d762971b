"""Scratch storage for intermediate data, kept in a shared directory so that it survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from resultframe.storage.folder import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """This application's part of the folder named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine falls back to a temporary folder, which goes when it ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (current_dir or "").startswith(
        Folder(spark, configured_dir).full_path() + "/"
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="resultframe-")
        sc.setCheckpointDir(temp_dir)
        Folder(spark, temp_dir).remove_at_exit()
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a scratch path for callers that only need the DataFrame a job returns."""
    return str(output_dir) if output_dir else make_scratch_path(spark, "output")


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame to compute it once and truncate its lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a wide DataFrame as Parquet, so downstream steps benefit from column pruning.

    The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, "staged")
    rows.write.parquet(path, compression=compression)
    Folder(spark, path).remove_at_exit()
    return spark.read.schema(rows.schema).parquet(path)
