"""Named queries that replay a table through a streaming job and return the job's final output.

Calling a query again with the same ``out`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from resultframe.schemas import RECORD_FIELDS
from resultframe.session import create_local_df
from resultframe.sources.tables import read_table
from resultframe.storage.scratch import resolve_output_dir
from resultframe.streaming import ingest, log_reports, monitoring, reporting
from resultframe.streaming.inputs import replay_table
from resultframe.streaming.job import StreamJob


def stream_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Log a record or placeholder for each incoming page, ignoring duplicate deliveries."""
    job = _run_replay(
        ingest.PageIngest(spark, resolve_output_dir(spark, out)), data_dir, "responses"
    )
    return job.log.records().select("response_id", "requested", *RECORD_FIELDS)


def stream_upsert_results(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert each student's latest result per exam into a lookup table, directly from incoming pages."""
    return _run_replay(
        ingest.LatestResults(spark, resolve_output_dir(spark, out)),
        data_dir,
        "responses",
    ).results.read()


def stream_log_import(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load incoming log lines into a typed table and return running counts per log."""
    return _run_replay(
        ingest.LogImport(spark, resolve_output_dir(spark, out)), data_dir, "log_lines"
    ).tally.read()


def stream_first_marks(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally maintain each student's first mark per subject, without rescanning earlier records."""
    return _run_replay(
        ingest.FirstMarks(spark, resolve_output_dir(spark, out)),
        data_dir,
        "exam_records",
    ).read()


def stream_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Refresh the compact report as records arrive, adding a column for each new subject."""
    report = _run_replay(
        reporting.LiveReport(spark, resolve_output_dir(spark, out)),
        data_dir,
        "exam_records",
    ).report
    if not report.exists():
        return create_local_df(spark, f"seq bigint, {reporting.PACKED_RESULTS}")
    return report.packed_results().drop("extras")


def stream_log_to_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Refresh the compact report of JSON-lines logs as their lines arrive."""
    return _run_replay(
        log_reports.LiveLogReport(spark, resolve_output_dir(spark, out)),
        data_dir,
        "log_lines",
    ).results()


def stream_finalize(
    spark: SparkSession, data_dir: str, out: str | None = None, refresh: bool = True
) -> DataFrame:
    """Run a live scrape with interim compact reports, then write the detailed report after the last page."""
    job = reporting.LiveScrape(
        read_table(spark, data_dir, "scrape_runs"),
        resolve_output_dir(spark, out),
        refresh=refresh,
    )
    return (
        _run_replay(job, data_dir, "responses").finish().packed_results().drop("extras")
    )


def stream_run_progress(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count each run's answered, failed and open tickets as responses arrive."""
    job = monitoring.RunProgress(
        read_table(spark, data_dir, "scrape_runs"), resolve_output_dir(spark, out)
    )
    return _run_replay(job, data_dir, "responses").read()


def stream_fetch_health(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count each exam's requests, failures and result pages in ten-minute windows, including all late data."""
    return _run_replay(
        monitoring.FetchHealth(spark, resolve_output_dir(spark, out)),
        data_dir,
        "responses",
    ).windows.read()


def stream_outages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Detect outages of three or more failures in quick succession, whose tickets should be retried."""
    return _run_replay(
        monitoring.OutageDetector(spark, resolve_output_dir(spark, out)),
        data_dir,
        "responses",
    ).read()


def _run_replay[Job: StreamJob](job: Job, data_dir: str, table: str) -> Job:
    return job.drain(replay_table(job.spark, data_dir, table, f"{job.out}/landing"))
