"""Named queries that run an end-to-end job, write its output to ``out`` and return the rows read back."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from resultframe.functions.literals import collection_literal
from resultframe.functions.records import mark_count, ticket_column
from resultframe.plans import archive, scrape
from resultframe.reports.headers import DETAILED
from resultframe.session import run_concurrently
from resultframe.sources import logs
from resultframe.sources.tables import split_into_loads, read_repartitioned, read_table
from resultframe.storage.record_log import RecordLog
from resultframe.storage.scratch import resolve_output_dir


def scrape_to_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build a record log and the detailed report from the requested ranges and captured pages."""
    runs = read_table(spark, data_dir, "scrape_runs")
    responses = read_repartitioned(spark, data_dir, "responses")
    return (
        scrape.ScrapeOutput(spark, resolve_output_dir(spark, out))
        .run(runs, responses)
        .packed_results()
        .drop("extras")
    )


def report_per_run(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a detailed report for each scrape run, including only the subjects found in that run."""
    runs = read_table(spark, data_dir, "scrape_runs")
    responses = read_repartitioned(spark, data_dir, "responses")
    results_df = scrape.publish_run_reports(
        runs, responses, resolve_output_dir(spark, out)
    ).numbered("results")
    return results_df.selectExpr(
        "run_id", "string(requested_number) AS requested", "row_pos", "header", "cells"
    )


def resume_scrape(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge runs in chronological order, keeping the best outcome and record for each exam and ticket."""
    job = scrape.ResumableScrape(spark, resolve_output_dir(spark, out))
    responses = read_repartitioned(spark, data_dir, "responses")
    for runs in split_into_loads(
        read_table(spark, data_dir, "scrape_runs"), unix_micros("started_at")
    ).values():
        job.load(runs, responses)
    return job.read()


def append_ndjson(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the archive to an append-only JSON-lines log in exam order. Reruns append only new records."""
    log = RecordLog(spark, resolve_output_dir(spark, out))
    for records in split_into_loads(
        read_table(spark, data_dir, "exam_records"), col("exam_id")
    ).values():
        log.append_unseen(records, ["exam_id", "seq"])
    return log.records(position="line_pos").select(
        "line_pos",
        ticket_column(),
        "student.name",
        "result",
        "status",
        mark_count().alias("n_marks"),
        _as_line(),
    )


def overwrite_ndjson(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the input logs to files, then overwrite each with a snapshot of only its accepted records."""
    log_store = archive.IndexedLogStore(spark, resolve_output_dir(spark, out))
    log_store.store(read_table(spark, data_dir, "log_lines"))
    log_store.snapshot()
    line_pos = (col("line_no") - 1).alias("line_pos")
    return logs.filter_accepted_lines(logs.parse_lines(log_store.lines())).select(
        "log_id",
        line_pos,
        ticket_column(),
        "result",
        "status",
        mark_count().alias("n_marks"),
        _as_line(),
    )


def upsert_latest_records(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the archive, in arrival order, into a table of the latest record for each student and exam."""
    table = archive.LatestRecords(spark, resolve_output_dir(spark, out))
    for load_name, records in split_into_loads(
        read_repartitioned(spark, data_dir, "exam_records"), col("seq")
    ).items():
        table.load(load_name, records)
    return table.current.read()


def consolidate_records(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load pages, logs and submitted result files into one typed, deduplicated table."""
    sources = (
        read_repartitioned(spark, data_dir, name)
        for name in ("responses", "log_lines", "result_files")
    )
    return archive.consolidate_sources(*sources, resolve_output_dir(spark, out)).read(
        "records"
    )


def _as_line() -> Column:
    return col("json").alias("line")
