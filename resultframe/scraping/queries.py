"""Named queries over ``scrape_runs`` and ``responses``. Queries that persist tables write them to ``output_dir``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from resultframe.schemas import RECORD_FIELDS
from resultframe.scraping import outcomes, pages, runs
from resultframe.sources.tables import read_repartitioned, read_table
from resultframe.storage.scratch import resolve_output_dir
from resultframe.storage.table_set import TableSet


def key_range(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every ticket requested by each run, and write out the rejected runs."""
    scrape_runs = _read_and_validate_runs(spark, data_dir, output_dir)
    return runs.expand_requested_tickets(scrape_runs, "exam_id").selectExpr(
        "run_id", "requested AS hallticket", "exam_id"
    )


def merge_ticket_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each exam's overlapping and adjacent ticket ranges, and count the redundant lookups."""
    return runs.merge_run_ranges(read_table(spark, data_dir, "scrape_runs"))


def lookup_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each requested ticket to its latest response, including the HTML; nulls if it has none."""
    responses = outcomes.filter_with_run_id(
        read_table(spark, data_dir, "responses")
    ).drop("exam_id")
    latest_responses = outcomes.last_responses(
        responses.withColumnRenamed("hallticket", "requested")
    )
    return outcomes.join_requests_to_responses(
        read_table(spark, data_dir, "scrape_runs"), latest_responses
    )


def marker_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the responses that contain the result page marker, without parsing the HTML."""
    marked_pages = pages.filter_marked_pages(read_table(spark, data_dir, "responses"))
    return marked_pages.select(
        "response_id", "exam_id", "hallticket", length("html").alias("n_chars")
    ).distinct()


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cell text from every row of the student, marks and result tables on every page."""
    return pages.extract_table_cells(
        read_repartitioned(spark, data_dir, "responses"),
        pages.DEFAULT_PAGE_LAYOUT.table_ids,
    )


def parse_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each result page into a record with the student, marks and overall result."""
    accepted_pages = _read_accepted_pages(spark, data_dir)
    return pages.deduplicate_responses(
        accepted_pages.select("response_id", "requested", "student", "marks", "result")
    )


def extract_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the personal details from each result page."""
    return (
        _read_accepted_pages(spark, data_dir)
        .select("response_id", "student.*")
        .distinct()
    )


def extract_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the overall result from each result page; null if the page has none."""
    return (
        _read_accepted_pages(spark, data_dir)
        .select("response_id", "exam_id", "student.hallticket", "result")
        .distinct()
    )


def extract_marks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the marks from each student's latest page as a long-format table partitioned by exam."""
    marks = pages.get_latest_marks(_read_accepted_pages(spark, data_dir))
    published = TableSet(spark, resolve_output_dir(spark, output_dir)).publish(
        {"marks": marks}, partitionBy="exam_id"
    )
    return published.read("marks")


def fill_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each answered response's record, or a placeholder so that its ticket still appears in reports."""
    logged = pages.classify_responses(
        read_repartitioned(spark, data_dir, "responses")
    ).filter(pages.is_logged())
    return pages.deduplicate_responses(
        logged.select("response_id", "requested", *RECORD_FIELDS)
    )


def page_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages by parse verdict and HTML structure, to detect site redesigns and error pages."""
    return pages.audit_layouts(read_repartitioned(spark, data_dir, "responses"))


def ticket_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that returned another student's page, and flag whether the correct page was also captured."""
    return pages.find_ticket_mismatches(_read_accepted_pages(spark, data_dir))


def classify_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every requested ticket as SAVED, NO_RESULT or ERROR, and write out the rejected runs."""
    classified = outcomes.classify_requests(
        _read_and_validate_runs(spark, data_dir, output_dir),
        read_repartitioned(spark, data_dir, "responses"),
    )
    return classified.withColumnRenamed("requested", "hallticket")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run with the validity of its range and its ticket counts by outcome."""
    scrape_runs = read_table(spark, data_dir, "scrape_runs")
    return outcomes.summarise_runs(
        scrape_runs, read_repartitioned(spark, data_dir, "responses")
    )


def stray_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the responses that no report uses: those that have no run, were not requested, or are superseded."""
    unmatched = outcomes.find_unmatched_responses(
        read_table(spark, data_dir, "scrape_runs"),
        read_table(spark, data_dir, "responses"),
    )
    published = TableSet(spark, resolve_output_dir(spark, output_dir)).publish(
        {"quarantine": unmatched}
    )
    return published.read("quarantine").select(
        "response_id", "run_id", "hallticket", "reason", "n_deliveries"
    )


def retry_ranges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ranges still to be fetched as ``scrape_runs`` with unused run ids, for a new scrape."""
    return _plan_and_store_runs(spark, data_dir, output_dir, outcomes.open_ranges)


def recheck_ranges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write new runs for tickets whose placeholders are based only on server-busy, empty or malformed pages."""
    return _plan_and_store_runs(spark, data_dir, output_dir, outcomes.doubtful_ranges)


def _plan_and_store_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None, find_ranges: Callable
) -> DataFrame:
    scrape_runs = read_table(spark, data_dir, "scrape_runs")
    ranges = find_ranges(scrape_runs, read_repartitioned(spark, data_dir, "responses"))
    published = TableSet(spark, resolve_output_dir(spark, output_dir)).publish(
        {"scrape_runs": runs.ranges_to_runs(ranges, scrape_runs)}
    )
    return published.read("scrape_runs").select(*ranges.columns)


def _read_accepted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.get_accepted_pages(read_repartitioned(spark, data_dir, "responses"))


def _read_and_validate_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    scrape_runs = read_table(spark, data_dir, "scrape_runs")
    TableSet(spark, resolve_output_dir(spark, output_dir)).publish(
        {"refused_runs": runs.refused_runs(scrape_runs)}
    )
    return scrape_runs
