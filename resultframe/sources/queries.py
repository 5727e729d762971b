"""Named queries over ``log_lines`` and ``result_files``. Queries that persist tables write them to ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from resultframe.sources import logs
from resultframe.sources.tables import read_repartitioned
from resultframe.storage.scratch import resolve_output_dir
from resultframe.storage.table_set import TableSet


def read_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log line that is exactly one JSON object into a typed record, and skip the rest."""
    return logs.flatten_student_columns(
        logs.filter_accepted_lines(_read_parsed_lines(spark, data_dir)), *logs.LINE_KEY
    )


def ndjson_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the log lines that are neither blank nor a record, with their position and rejection reason."""
    rejected = logs.rejected_lines(_read_parsed_lines(spark, data_dir))
    return (
        TableSet(spark, resolve_output_dir(spark, output_dir))
        .publish({"quarantine": rejected})
        .read("quarantine")
    )


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten log records of any schema into one row per field, so that unknown fields are preserved."""
    return logs.flatten_lines(read_repartitioned(spark, data_dir, "log_lines"))


def log_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field in the logs with its types, counts and first occurrence."""
    return logs.profile_fields(flatten_records(spark, data_dir))


def _read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.parse_lines(read_repartitioned(spark, data_dir, "log_lines"))
