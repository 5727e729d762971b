"""Streaming jobs that incrementally maintain a full report.

A new code or an earlier mark can change any row of ``results`` and ``grades``, so each refresh republishes both,
building them from incrementally merged first marks. ``marks`` and ``raw`` only ingest the batch, regardless of its
position in the log: their rows retain the sort keys, and the report references their files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from resultframe.functions.records import ticket_column
from resultframe.functions.text import null_to_empty
from resultframe.functions.tickets import extract_class_code
from resultframe.operators.joins import (
    lookup_join,
    with_auto_join_hint,
    filter_by_incoming_keys,
)
from resultframe.operators.picking import last_per_key
from resultframe.operators.sizing import MARK_BYTES, RECORD_BYTES, sized_tasks
from resultframe.plans.scrape import (
    LOG_ORDER,
    ScrapeOutput,
    with_log_order_column,
    build_request_report,
)
from resultframe.reports.headers import COMPACT
from resultframe.reports.marks import (
    group_marks_by_ticket,
    merge_first_marks,
    merge_tickets,
    explode_report_marks,
    ticket_marks,
)
from resultframe.reports.single import Report, raw_text
from resultframe.reports.sizes import estimate_record_bytes
from resultframe.reports.stored import StoredReport
from resultframe.schemas import MARK_FIELDS, RECORD, STUDENT_TYPE
from resultframe.scraping import outcomes, pages
from resultframe.scraping.runs import filter_requested, estimate_request_bytes
from resultframe.session import run_concurrently
from resultframe.storage.loaded_table import BUCKET, MergeTable
from resultframe.storage.output import CommitLog
from resultframe.storage.scratch import checkpointed, staged
from resultframe.streaming.job import DeduplicatedResponseJob, StreamJob

PACKED_RESULTS = "row_pos bigint, hallticket string, name string, father string, grades array<string>, result string"
DEFAULT_BUCKETS = 16

_LONG_TABLES = {
    "marks": ", ".join(f"{name} string" for name in ("hallticket", *MARK_FIELDS)),
    "raw": "json string",
}


class LongTables:
    """The ``marks`` and ``raw`` tables of a live report. ``keys`` is the DDL of the columns that define log order."""

    def __init__(self, spark: SparkSession, folder: str, keys: str):
        self.order = StructType.fromDDL(keys).names
        self._keys = {"marks": f"{keys}, mark_pos int", "raw": keys}
        self._tables = {
            name: MergeTable(
                spark,
                f"{folder}/{name}",
                f"{_LONG_TABLES[name]}, {keys_ddl}",
                sort_by=self.order,
            )
            for name, keys_ddl in self._keys.items()
        }

    def add(
        self, load_id: str, records: DataFrame, delete_keys: DataFrame | None = None
    ) -> None:
        """Add ``records`` to both tables, deleting existing rows that match ``delete_keys`` if given."""
        marks = self._tables["marks"]
        raw = self._tables["raw"]
        run_concurrently(
            records.sparkSession,
            lambda: marks.add(
                load_id,
                records,
                delete_keys,
                lambda df: explode_report_marks(df, *self.order),
            ),
            lambda: raw.add(
                load_id,
                records,
                delete_keys,
                lambda df: df.select(*self.order, raw_text(df)),
            ),
        )

    def marks(self) -> DataFrame:
        """Return the marks with their record keys."""
        return self._tables["marks"].read()

    def loads(self) -> set[str]:
        """Return the load IDs committed to both tables."""
        return set.intersection(
            *(set(table.loads()) for table in self._tables.values())
        )

    def publish_with(self, report: Report, store: StoredReport) -> None:
        external_tables = {
            name: {
                "schema": _LONG_TABLES[name],
                "order": self._keys[name],
                "paths": table.paths(table.current()["parts"]),
            }
            for name, table in self._tables.items()
        }
        report.publish(store, tables=("results", "grades"), elsewhere=external_tables)


class LiveReport(StreamJob):
    """Republishes the compact ``report`` after each batch of records. No report exists while there are no records.

    ``keys`` is the DDL of the columns that identify a record and define log order. Set ``has_extras`` for records
    parsed from JSON.
    """

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        keys: str = "seq bigint",
        has_extras: bool = False,
    ):
        super().__init__(spark, out)
        self.report = StoredReport(spark, f"{out}/report")
        records_ddl = f"{keys}, student {STUDENT_TYPE}, result string" + (
            ", extras map<string,string>" if has_extras else ""
        )
        self._shown = MergeTable(spark, f"{out}/records", records_ddl)
        self._long = LongTables(spark, out, keys)
        self._tickets = MergeTable(
            spark,
            f"{out}/tickets",
            f"hallticket string, first_marks map<string,struct<grade string, {keys}, mark_pos int, n_marks bigint>>, "
            "n_records bigint",
            lambda df: merge_tickets(df, self._long.order),
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        self.refresh(batch, load_id)

    def refresh(
        self, records: DataFrame, load_id: str, deleted_df: DataFrame | None = None
    ) -> None:
        """Add ``records`` and publish. ``deleted_df`` holds the keys and hallticket of existing records to delete."""
        sort_keys = self._long.order
        if deleted_df is None:
            run_concurrently(
                self.spark,
                lambda: self._shown.add(load_id, records),
                lambda: self._tickets.add(
                    load_id,
                    ticket_marks(records, sort_keys, ["grade"], with_places=True),
                ),
                lambda: self._long.add(load_id, records),
            )
        else:
            self._replace(records, load_id, deleted_df)
            if self._shown.read().isEmpty():
                self.report.withdraw()
                return
        self._long.publish_with(
            Report(
                self._shown.read(), sort_keys, COMPACT, sort_keys, self._tickets.read()
            ),
            self.report,
        )

    def _replace(self, records: DataFrame, load_id: str, deleted_df: DataFrame) -> None:
        """Apply inserts and deletes, recomputing first marks for the tickets that had records deleted.

        A deleted mark may have shadowed later ones, so those first marks are rebuilt from the remaining marks.
        """
        sort_keys = self._long.order
        affected_tickets, *_ = run_concurrently(
            self.spark,
            lambda: with_auto_join_hint(
                checkpointed(deleted_df.select("hallticket").fillna("").distinct())
            ),
            lambda: self._shown.add(load_id, records, deleted_df.select(*sort_keys)),
            lambda: self._long.add(load_id, records, deleted_df.select(*sort_keys)),
        )
        marks_df = self._long.marks().selectExpr(
            "hallticket", "code", "grade", *sort_keys, "mark_pos", "0 AS n_records"
        )
        counts_df = self._shown.read().select(
            null_to_empty(ticket_column()).alias("hallticket"),
            *sort_keys,
            lit(1).alias("n_records"),
        )
        affected_df = marks_df.unionByName(counts_df, allowMissingColumns=True).join(
            affected_tickets, "hallticket", "semi"
        )
        first_marks_df = merge_first_marks(
            affected_df.withColumn("n_marks", lit(1)), sort_keys
        )
        unaffected_df = ticket_marks(
            records, sort_keys, ["grade"], with_places=True
        ).join(affected_tickets, "hallticket", "anti")
        self._tickets.add(
            load_id,
            group_marks_by_ticket(
                first_marks_df, ["grade", *sort_keys, "mark_pos"]
            ).unionByName(unaffected_df),
            affected_tickets,
        )


class LiveScrape(DeduplicatedResponseJob):
    """Logs the pages of an in-progress scrape, publishing interim compact reports and a final detailed report.

    A new instance resumes from the state stored at ``out``. With ``fresh``, it clears the log and restarts from
    the first page. ``refresh`` enables or disables the interim reports.

    Responses are hashed into ``n_buckets`` buckets by the class code of the ticket on the page. A run requests a
    single class, so a refresh reads marks from only a few buckets. Set ``n_buckets`` well above the number of
    concurrent runs. The bucket count is fixed once a scrape has started.
    """

    def __init__(
        self,
        runs: DataFrame,
        out: str,
        fresh: bool = False,
        refresh: bool = True,
        layout: pages.PageLayout = pages.DEFAULT_PAGE_LAYOUT,
        n_buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(runs.sparkSession, out)
        self._runs = runs
        self._refresh = refresh
        self._layout = layout
        self.scrape = ScrapeOutput(self.spark, out)
        self._attempt, self._n_buckets = self._current_attempt(fresh, n_buckets)
        self._answers = MergeTable(
            self.spark,
            f"{self._attempt}/answers",
            f"run_id bigint, requested string, response_id bigint, outcome string, error string, {RECORD}, "
            f"{BUCKET} int",
        )
        self._outdated = MergeTable(
            self.spark,
            f"{self._attempt}/outdated",
            "response_id bigint",
            lambda df: df.distinct(),
        )
        self._long = LongTables(
            self.spark, self._attempt, "run_id bigint, requested_number bigint"
        )
        self._tickets = MergeTable(
            self.spark,
            f"{self._attempt}/tickets",
            "hallticket string, first_marks map<string,struct<grade:string,n_marks:bigint>>, n_records bigint, "
            "version int",
            lambda df: last_per_key(df, ["hallticket"], ["version"]),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return pages.classify_responses(
            outcomes.filter_with_run_id(stream), self._layout
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        requested_df = checkpointed(filter_requested(batch, self._runs))
        if requested_df.isEmpty():
            return
        bucket = pmod(
            xxhash64(coalesce(extract_class_code(ticket_column()), ticket_column())),
            lit(self._n_buckets),
        )
        run_concurrently(
            self.spark,
            lambda: self.scrape.log.append(
                load_id, requested_df.filter(pages.is_logged())
            ),
            lambda: self._answers.add(load_id, requested_df.withColumn(BUCKET, bucket)),
        )
        if self._refresh:
            self._refresh_report(requested_df, load_id)

    def finish(self, running_query: StreamingQuery | None = None) -> StoredReport:
        """Write the final log and the detailed report, first draining and stopping ``running_query`` if given."""
        if running_query is not None:
            running_query.processAllAvailable()
            running_query.stop()
        responses_df = self._answers.read().drop(BUCKET)
        with sized_tasks(
            self.spark,
            estimate_record_bytes(responses_df) + estimate_request_bytes(self._runs),
        ):
            classified_df = staged(
                outcomes.join_requests_with_errors(
                    self._runs, outcomes.last_responses(responses_df)
                )
            )
        return self.scrape.finish(self._runs, classified_df)

    def state_folder(self) -> str:
        return self._attempt

    def _take(self, batch: DataFrame, load_id: str) -> None:
        """Process a batch with tasks sized for the batch plus all stored data, since the two may be merged.

        The size of the stored data is estimated from row counts alone.
        """
        batch_bytes, n_responses, n_marks = run_concurrently(
            self.spark,
            lambda: estimate_record_bytes(batch),
            self._answers.read().count,
            self._long.marks().count,
        )
        total_bytes = batch_bytes + n_responses * RECORD_BYTES + n_marks * MARK_BYTES
        # A streaming query plans its micro-batches in a separate SparkSession, so configure both.
        with sized_tasks(self.spark, total_bytes), sized_tasks(
            batch.sparkSession, total_bytes
        ):
            super()._take(batch, load_id)

    def _refresh_report(self, incoming_df: DataFrame, load_id: str) -> None:
        """Refresh the report, recomputing first marks only for the tickets affected by the batch.

        Recomputing is needed because a later response can supersede a record. Only the batch's requests are
        re-evaluated, and the IDs of their superseded responses are stored. ``results`` scans the remaining responses
        without their marks, and neither aggregates nor materializes them. After batches that skipped the refresh,
        all requests are treated as affected.
        """
        summaries_df = self._answers.read().drop("marks", "error", "status")
        refreshed_loads = self._long.loads().intersection(
            self._tickets.loads(), self._outdated.loads()
        )
        is_up_to_date = set(self._answers.loads()[-2:-1]) <= refreshed_loads
        matched_df = (
            filter_by_incoming_keys(
                summaries_df, incoming_df, outcomes.REQUEST_KEY, ["response_id"]
            )
            if is_up_to_date
            else summaries_df
        )
        affected_df = checkpointed(
            with_log_order_column(matched_df).select(
                *LOG_ORDER, "response_id", "outcome", ticket_column(), BUCKET
            )
        )

        def update_superseded_ids() -> DataFrame:
            latest_df = affected_df.groupBy(*LOG_ORDER).agg(
                F.max("response_id").alias("response_id")
            )
            self._outdated.add(
                load_id, affected_df.join(latest_df, "response_id", "anti")
            )
            return with_auto_join_hint(checkpointed(self._outdated.read()))

        def get_affected_tickets() -> DataFrame:
            return checkpointed(
                affected_df.filter(pages.is_logged())
                .select("hallticket", BUCKET)
                .distinct()
            )

        superseded_ids, tickets = run_concurrently(
            self.spark, update_superseded_ids, get_affected_tickets
        )
        logged_df = summaries_df.filter(pages.is_logged()).join(
            superseded_ids, "response_id", "anti"
        )
        records = checkpointed(
            with_log_order_column(self._records_of(tickets, superseded_ids))
        )

        def update_tickets() -> None:
            # Force a sort-merge join: Spark sizes the first marks from the compressed responses and would broadcast them.
            first_marks_df = tickets.join(
                ticket_marks(records, LOG_ORDER, ["grade"]).hint("merge"),
                "hallticket",
                "left",
            )
            self._tickets.add(
                load_id,
                first_marks_df.withColumn("version", lit(len(self._tickets.loads()))),
            )

        run_concurrently(
            self.spark,
            update_tickets,
            lambda: self._long.add(
                load_id,
                records.join(affected_df, LOG_ORDER, "semi"),
                affected_df.select(*LOG_ORDER),
            ),
        )
        if self.scrape.report.exists() or not logged_df.isEmpty():
            report = build_request_report(
                logged_df, COMPACT, tickets=self._tickets.read().filter("n_records > 0")
            )
            self._long.publish_with(report, self.scrape.report)

    def _records_of(self, tickets: DataFrame, superseded_ids: DataFrame) -> DataFrame:
        """Return the full logged, non-superseded responses for ``tickets``, reading only those tickets' buckets."""
        buckets = [bucket for (bucket,) in tickets.select(BUCKET).distinct().collect()]
        pruned_df = self._answers.read().filter(
            col(BUCKET).isin(buckets) & pages.is_logged()
        )
        current_df = pruned_df.join(superseded_ids, "response_id", "anti").withColumn(
            "hallticket", ticket_column()
        )
        matched_df = lookup_join(
            current_df,
            tickets.select("hallticket"),
            ["hallticket"],
            ["response_id"],
            "semi",
        )
        return matched_df.drop("hallticket")

    def _current_attempt(self, fresh: bool, n_buckets: int) -> tuple[str, int]:
        """Return the current attempt's state folder and bucket count, starting a new attempt if needed.

        Each fresh start gets its own bucket count and its own folder for the checkpoint and stored responses.
        """
        attempts = CommitLog(self.spark, f"{self.out}/attempts")
        current = attempts.current()
        if fresh or not current["parts"]:
            # End the old attempt first, so that an interruption during these steps triggers another fresh start.
            current = attempts.commit(current, [])
            self.scrape.log.clear()
            current = attempts.commit(
                current, [{"folder": attempts.new_folder(current)}], n_buckets=n_buckets
            )
        return attempts.paths(current["parts"])[0], current["n_buckets"]
