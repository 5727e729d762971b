"""Streaming jobs that ingest pages, log lines or records into a log or lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from resultframe.functions.records import is_placeholder, mark_count
from resultframe.operators.picking import first_per_key, aggregate_per_key
from resultframe.reports.marks import explode_report_marks
from resultframe.schemas import MARKS_TYPE, RECORD
from resultframe.scraping import pages
from resultframe.session import run_concurrently
from resultframe.sources import logs
from resultframe.storage.loaded_table import AppendTable, MergeTable
from resultframe.storage.record_log import RecordLog
from resultframe.streaming.job import DeduplicatedResponseJob, StreamJob

_IMPORT_COUNT_COLUMNS = (
    "n_records",
    "n_placeholders",
    "n_marks",
    "n_blank",
    "n_rejected",
)


class PageIngest(DeduplicatedResponseJob):
    """Appends a record or placeholder to ``log`` for each answered response, and writes the rest to ``failures``."""

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        layout: pages.PageLayout = pages.DEFAULT_PAGE_LAYOUT,
    ):
        super().__init__(spark, out)
        self._layout = layout
        self.log = RecordLog(
            spark, f"{out}/log", origin="response_id bigint, requested string"
        )
        self.failures = AppendTable(
            spark,
            f"{out}/failures",
            "response_id bigint, run_id bigint, exam_id bigint, requested string, fetched_at timestamp, error string",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return pages.classify_responses(stream_df, self._layout)

    def apply(self, batch_df: DataFrame, load_name: str) -> None:
        run_concurrently(
            self.spark,
            lambda: self.log.append(load_name, batch_df.filter(pages.is_logged())),
            lambda: self.failures.add(load_name, batch_df.filter(~pages.is_logged())),
        )


class LatestResults(StreamJob):
    """Upserts the latest fetched page per student and exam into ``results``. A failed fetch never removes a result."""

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        layout: pages.PageLayout = pages.DEFAULT_PAGE_LAYOUT,
    ):
        super().__init__(spark, out)
        self._layout = layout
        self.results = MergeTable(
            spark,
            f"{out}/results",
            "exam_id bigint, hallticket string, response_id bigint, fetched_at timestamp, name string, "
            f"marks {MARKS_TYPE}, result string",
            pages.newest_results,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return pages.key_by_displayed_ticket(
            pages.get_accepted_pages(stream_df, self._layout)
        ).filter(col("hallticket") != "")

    def apply(self, batch_df: DataFrame, load_name: str) -> None:
        self.results.add(load_name, batch_df)


class LogImport(StreamJob):
    """Appends shipped log lines to the typed ``records`` table or to ``rejects``, with per-log counts in ``tally``."""

    def __init__(self, spark: SparkSession, out: str):
        super().__init__(spark, out)
        position_schema = "log_id bigint, line_no bigint"
        self.records = AppendTable(
            spark, f"{out}/records", f"{position_schema}, {RECORD}"
        )
        self.rejects = AppendTable(
            spark, f"{out}/rejects", f"{position_schema}, reason string, line string"
        )
        counts_schema = ", ".join(
            f"{name} bigint"
            for name in ("log_id", *_IMPORT_COUNT_COLUMNS, "last_line_no")
        )
        self.tally = MergeTable(
            spark,
            f"{out}/tally",
            counts_schema,
            lambda df: aggregate_per_key(df, ["log_id"], greatest=["last_line_no"]),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return logs.nullify_accepted_text(logs.parse_lines(stream_df)).drop(
            "json", "extras"
        )

    def apply(self, batch_df: DataFrame, load_name: str) -> None:
        counts_df = batch_df.withColumns(
            {
                "n_records": col("kind") == "RECORD",
                "n_placeholders": is_placeholder(),
                "n_marks": mark_count(),
                "n_blank": col("kind") == "BLANK",
                "n_rejected": logs.is_rejected(),
                "last_line_no": col("line_no"),
            }
        )
        run_concurrently(
            self.spark,
            lambda: self.records.add(load_name, logs.filter_accepted_lines(batch_df)),
            lambda: self.rejects.add(load_name, logs.rejected_lines(batch_df)),
            lambda: self.tally.add(load_name, counts_df),
        )


class FirstMarks(StreamJob):
    """Maintains the first mark (by log order, not arrival order) and the mark count per hall ticket and code."""

    caches_batches = False

    def __init__(self, spark: SparkSession, out: str):
        super().__init__(spark, out)
        self._marks = MergeTable(
            spark,
            f"{out}/first_marks",
            "hallticket string, code string, subject string, credits string, grade string, seq bigint, "
            "mark_pos int, n_marks bigint",
            lambda df: first_per_key(
                df,
                ["hallticket", "code"],
                ["seq", "mark_pos"],
                n_marks=F.sum("n_marks"),
            ),
        )

    def apply(self, batch_df: DataFrame, load_name: str) -> None:
        self._marks.add(
            load_name,
            explode_report_marks(batch_df, "seq").withColumn("n_marks", lit(1)),
        )

    def read(self) -> DataFrame:
        return self._marks.read().drop("mark_pos")
