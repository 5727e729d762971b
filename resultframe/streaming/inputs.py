"""Streaming readers for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from resultframe.schemas import TABLE_SCHEMAS
from resultframe.sources.tables import file_count, read_table, table_path
from resultframe.storage.folder import Folder

# Rows of a table with the same values in these columns are duplicates.
_PRIMARY_KEYS = {
    "responses": ["response_id"],
    "log_lines": ["log_id", "line_no"],
    "exam_records": ["seq"],
}


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(str(path))


def replay_table(
    spark: SparkSession, data_dir: str, table: str, landing_dir: str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of up to ``n_batches`` micro-batches. After a restart, stream only new rows.

    A directory is streamed in place. A single file cannot be, so rows missing from ``landing_dir`` are staged there
    as new files. Once a job has used ``landing_dir`` it continues to, because a checkpoint is tied to one source.
    """
    source_path = table_path(data_dir, table)
    if (
        Folder(spark, landing_dir).exists()
        or not Folder(spark, source_path).is_folder()
    ):
        _stage_new_rows(
            read_table(spark, data_dir, table),
            _PRIMARY_KEYS[table],
            landing_dir,
            n_batches,
        )
        source_path = landing_dir
    n_files = file_count(spark.read.schema(TABLE_SCHEMAS[table]).parquet(source_path))
    return read_parquet_stream(
        spark, source_path, table, math.ceil(n_files / n_batches)
    )


def _stage_new_rows(
    df: DataFrame, keys: list[str], landing_dir: str, n_batches: int
) -> None:
    spark = df.sparkSession
    landing_exists = Folder(spark, landing_dir).exists()
    if landing_exists:
        df = df.join(
            spark.read.schema(df.schema).parquet(landing_dir).select(*keys).distinct(),
            keys,
            "anti",
        )
    n_rows = df.count()
    if n_rows or not landing_exists:
        rows_per_file = (
            n_rows // (n_batches * spark.sparkContext.defaultParallelism) + 1
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            landing_dir, mode="append"
        )
