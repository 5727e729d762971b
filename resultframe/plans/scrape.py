"""Build a log and a report from requested ranges and captured pages, in one batch or incrementally by run."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, octet_length, unix_micros, when

from resultframe.functions.per_value import limit_arrow_batch_size
from resultframe.operators.picking import last_per_key
from resultframe.operators.sizing import sized_tasks
from resultframe.reports.grouped import ReportShelf
from resultframe.reports.headers import DETAILED
from resultframe.reports.single import Report
from resultframe.reports.sizes import estimate_record_bytes
from resultframe.reports.stored import StoredReport
from resultframe.schemas import NO_RESULT, RECORD, TABLE_SCHEMAS
from resultframe.scraping import outcomes
from resultframe.scraping.pages import DEFAULT_PAGE_LAYOUT, PageLayout, is_logged
from resultframe.scraping.runs import refused_runs, estimate_request_bytes
from resultframe.storage.loaded_table import AppendTable, MergeTable
from resultframe.storage.record_log import RecordLog
from resultframe.storage.scratch import checkpointed, staged

LOG_ORDER = ["run_id", "requested_number"]


class ScrapeOutput:
    """The output of a scrape: ``log``, where each line identifies its originating request, and ``report``.

    The report contains ``errors`` and ``refused_runs`` in addition to its four standard tables.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.log = RecordLog(
            spark, f"{out}/log", origin="run_id bigint, requested string"
        )
        self.report = StoredReport(spark, f"{out}/report")

    def run(
        self,
        runs: DataFrame,
        responses: DataFrame,
        layout: PageLayout = DEFAULT_PAGE_LAYOUT,
    ) -> StoredReport:
        """Classify every requested ticket, then overwrite the log and the detailed report."""
        with _page_sizing_context(runs, responses):
            classified_df = staged(
                outcomes.classify_requests(
                    runs, responses, with_records=True, layout=layout
                )
            )
        return self.finish(runs, classified_df)

    def finish(self, runs: DataFrame, classified_df: DataFrame) -> StoredReport:
        """Log the materialised ``classified_df`` by run and ticket number, then build the report from the written log."""
        with sized_tasks(runs.sparkSession, estimate_record_bytes(classified_df)):
            self.log.replace(
                with_log_order_column(classified_df.filter(is_logged())), LOG_ORDER
            )
            report = build_request_report(
                checkpointed(self.log.records_in_order().drop("json")),
                DETAILED,
                in_order=True,
            )
        errors_df = outcomes.get_failed_requests(classified_df)
        return report.publish(
            self.report,
            list_subjects=True,
            errors=errors_df,
            refused_runs=refused_runs(runs),
        )


def publish_run_reports(
    runs: DataFrame,
    responses: DataFrame,
    out: str,
    layout: PageLayout = DEFAULT_PAGE_LAYOUT,
) -> ReportShelf:
    """Overwrite the reports at ``out`` with one detailed report per run, each independent of the other runs."""
    classified_df = outcomes.classify_requests(
        runs, responses, with_records=True, layout=layout
    )
    with _page_sizing_context(runs, responses):
        records = staged(with_log_order_column(classified_df.filter(is_logged())))
    return ReportShelf(runs.sparkSession, out, "run_id", layout=DETAILED).publish_all(
        records, ["requested_number"]
    )


def with_log_order_column(records: DataFrame) -> DataFrame:
    """Add the ``requested_number`` sort column required by ``LOG_ORDER``."""
    return records.withColumn("requested_number", col("requested").cast("long"))


def build_request_report(records: DataFrame, layout: str, **options) -> Report:
    """Build a report whose log order is run and requested number, regardless of page arrival order."""
    return Report(
        with_log_order_column(records),
        LOG_ORDER,
        layout,
        outcomes.REQUEST_KEY,
        **options,
    )


class ResumableScrape:
    """The best outcome for each exam and requested ticket, updated incrementally as runs are loaded.

    The earliest run that saved a ticket takes precedence, followed by the latest placeholder and then
    the latest error.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.runs = AppendTable(spark, f"{out}/runs", TABLE_SCHEMAS["scrape_runs"])
        self.tickets = MergeTable(
            spark,
            f"{out}/tickets",
            f"exam_id bigint, requested string, run_id bigint, started_at timestamp, outcome string, {RECORD}, "
            "n_runs bigint",
            _select_best_outcomes,
        )

    def load(
        self,
        runs: DataFrame,
        responses: DataFrame,
        layout: PageLayout = DEFAULT_PAGE_LAYOUT,
    ) -> None:
        """Merge the finished runs that have not been loaded yet.

        Runs are recorded before they are merged, so an interrupted load is completed by the next call,
        whose ``responses`` must therefore still cover the interrupted runs.
        """
        self.runs.add_unseen(runs, "run_id")
        for load_name in self.runs.loads_missing_from(self.tickets):
            new_runs = self.runs.read_load(load_name)
            new_responses = outcomes.prefilter_by_runs(responses, new_runs)
            classified_df = outcomes.classify_requests(
                new_runs,
                new_responses,
                "exam_id",
                "started_at",
                with_records=True,
                layout=layout,
            )
            with _page_sizing_context(new_runs, new_responses):
                self.tickets.add(load_name, classified_df.withColumn("n_runs", lit(1)))

    def read(self) -> DataFrame:
        """Return each ticket's selected run and outcome, the number of runs that requested it, and its saved record."""
        outcome_columns = ("exam_id", "requested", "run_id", "outcome", "n_runs")
        return self.tickets.read().select(
            *outcome_columns, "student.hallticket", "student.name", "marks", "result"
        )


@contextmanager
def _page_sizing_context(runs: DataFrame, responses: DataFrame) -> Iterator[None]:
    """Size Arrow batches and tasks for classifying ``responses``, using page size as a proxy for record size."""
    (page_bytes,) = (
        outcomes.filter_with_run_id(responses).agg(F.sum(octet_length("html"))).first()
    )
    with limit_arrow_batch_size(runs.sparkSession), sized_tasks(
        runs.sparkSession, (page_bytes or 0) + estimate_request_bytes(runs)
    ):
        yield


def _select_best_outcomes(rows: DataFrame) -> DataFrame:
    is_saved = col("outcome") == "SAVED"
    run_order = (unix_micros("started_at"), col("run_id"))
    # Bitwise NOT reverses integer ordering and, unlike negation, cannot overflow.
    earliest_if_saved = (
        when(is_saved, bitwise_not(key)).otherwise(key) for key in run_order
    )
    sort_keys = [is_saved, col("outcome") == NO_RESULT, *earliest_if_saved]
    return last_per_key(
        rows, ["exam_id", "requested"], sort_keys, n_runs=F.sum("n_runs")
    )
