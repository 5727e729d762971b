"""Streaming jobs that monitor a scrape: run progress, fetch health and site outages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from resultframe.operators.intervals import with_island_start
from resultframe.operators.joins import lookup_join, filter_by_incoming_keys
from resultframe.operators.picking import aggregate_per_key
from resultframe.scraping import outcomes, pages
from resultframe.scraping.runs import filter_requested, range_length, filter_valid_runs
from resultframe.storage.loaded_table import MergeTable, SnapshotTable
from resultframe.storage.scratch import checkpointed
from resultframe.streaming.job import DeduplicatedResponseJob, StreamJob

_HEALTH_COUNT_COLUMNS = ("n_responses", "n_errors", "n_bad_status", "n_with_marker")


class RunProgress(StreamJob):
    """Tracks the counts of answered, failed and open tickets for each valid run.

    A later response may supersede an earlier one, so the state of each ticket is stored, and each batch updates
    the run counts with the deltas for the tickets it contains.
    """

    def __init__(self, runs: DataFrame, out: str):
        super().__init__(runs.sparkSession, out)
        self._runs = runs
        self._tickets = MergeTable(
            self.spark,
            f"{out}/tickets",
            "run_id bigint, requested string, response_id bigint, is_answered boolean",
            outcomes.last_responses,
        )
        self._progress = MergeTable(
            self.spark,
            f"{out}/progress",
            "run_id bigint, n_answered bigint, n_failed bigint, last_fetched_at timestamp",
            lambda df: aggregate_per_key(df, ["run_id"], greatest=["last_fetched_at"]),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        requested = col("hallticket").alias("requested")
        is_answered = pages.is_answered().alias("is_answered")
        return outcomes.filter_with_run_id(stream).select(
            "run_id", requested, "response_id", is_answered, "fetched_at"
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        incoming_df = checkpointed(
            filter_requested(
                outcomes.last_responses(batch, fetched_at=F.max("fetched_at")),
                self._runs,
            )
        )
        stored_df = self._tickets.read(
            lambda df: filter_by_incoming_keys(
                df, incoming_df, outcomes.REQUEST_KEY, ["response_id"]
            )
        )
        joined_df = incoming_df.join(
            stored_df.toDF(*outcomes.REQUEST_KEY, "known_id", "was_answered"),
            outcomes.REQUEST_KEY,
            "left",
        )

        def count_delta(state: bool) -> Column:
            current, previous = (
                col(name).eqNullSafe(state).cast("int")
                for name in ("is_answered", "was_answered")
            )
            return when(col("known_id") >= col("response_id"), 0).otherwise(
                current - previous
            )

        updates = {
            "n_answered": count_delta(True),
            "n_failed": count_delta(False),
            "last_fetched_at": col("fetched_at"),
        }
        # Commit the counts first: a replay that still has to write them needs the previous ticket state.
        self._progress.add(load_id, joined_df.withColumns(updates))
        self._tickets.add(load_id, incoming_df)

    def read(self) -> DataFrame:
        """Return the progress of every valid run, including runs with no responses yet."""
        run_sizes_df = filter_valid_runs(self._runs).select(
            "run_id", range_length().alias("n_requested")
        )
        progress_df = run_sizes_df.join(self._progress.read(), "run_id", "left").fillna(
            0, ["n_answered", "n_failed"]
        )
        n_open = "n_requested - n_answered - n_failed AS n_open"
        return progress_df.selectExpr(
            "run_id", "n_requested", "n_answered", "n_failed", n_open, "last_fetched_at"
        )


class FetchHealth(DeduplicatedResponseJob):
    """Counts responses, errors, bad statuses and result pages per exam and tumbling window, stored in ``windows``."""

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        window: str = "10 minutes",
        layout: pages.PageLayout = pages.DEFAULT_PAGE_LAYOUT,
    ):
        super().__init__(spark, out)
        self._window, self._layout = window, layout
        counts_ddl = ", ".join(f"{name} bigint" for name in _HEALTH_COUNT_COLUMNS)
        self.windows = MergeTable(
            spark,
            f"{out}/windows",
            f"exam_id bigint, window_start timestamp, {counts_ddl}",
            lambda df: aggregate_per_key(df, ["exam_id", "window_start"]),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_answered = pages.is_answered()
        flags = (
            lit(True),
            ~is_answered,
            is_answered & pages.has_bad_status(),
            is_answered & self._layout.has_marker(),
        )
        flag_columns = (
            flag.alias(name) for flag, name in zip(flags, _HEALTH_COUNT_COLUMNS)
        )
        return stream.select("response_id", "exam_id", "fetched_at", *flag_columns)

    def apply(self, batch: DataFrame, load_id: str) -> None:
        self.windows.add(
            load_id,
            batch.withColumn(
                "window_start", F.window("fetched_at", self._window)["start"]
            ),
        )


class OutageDetector(DeduplicatedResponseJob):
    """Detects site outages per exam and stores the requests to retry in ``failures``.

    Failures at most ``gap_seconds`` apart form one session. A late failure may merge two sessions, so each batch
    recomputes the sessions from its earliest failure onward and leaves earlier ones unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        gap_seconds: int = 60,
        min_failures: int = 3,
    ):
        super().__init__(spark, out)
        self._gap = gap_seconds * 1_000_000
        self._min_failures = min_failures
        self.failures = MergeTable(
            spark,
            f"{out}/failures",
            "response_id bigint, exam_id bigint, hallticket string, fetched_at timestamp",
        )
        self._spells = SnapshotTable(
            spark,
            f"{out}/spells",
            "exam_id bigint, first_at timestamp, last_at timestamp, n_failures bigint, n_tickets bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_site_failure()).select(*self.failures.schema.names)

    def apply(self, batch: DataFrame, load_id: str) -> None:
        self.failures.add(load_id, batch)
        sessions_df = self._spells.read()
        earliest_micros = batch.agg(F.min(unix_micros("fetched_at"))).first()[0]
        is_closed = unix_micros("last_at") < earliest_micros - self._gap
        lower_bound = least(F.min(unix_micros("first_at")), lit(earliest_micros)).alias(
            "since"
        )
        reopened_df = sessions_df.filter(~is_closed)

        # A global lower bound lets the scan skip old files. The join then applies the per-exam bounds.
        global_bound = timestamp_micros(lit(reopened_df.agg(lower_bound).first()[0]))
        recent_df = self.failures.read().filter(col("fetched_at") >= global_bound)
        bounded_df = lookup_join(
            recent_df,
            reopened_df.groupBy("exam_id").agg(lower_bound),
            ["exam_id"],
            ["response_id"],
            "left",
        )
        affected_df = bounded_df.filter(
            unix_micros("fetched_at") >= coalesce("since", lit(earliest_micros))
        )
        self._spells.replace(
            load_id,
            sessions_df.filter(is_closed).unionByName(
                sessionize_failures(affected_df, self._gap)
            ),
        )

    def read(self) -> DataFrame:
        """Return the sessions with at least ``min_failures`` failures, including ongoing ones."""
        return self._spells.read().filter(col("n_failures") >= self._min_failures)


def is_site_failure() -> Column:
    return ~pages.is_answered() | (col("http_status") >= 500)


def sessionize_failures(failures: DataFrame, gap_micros: int) -> DataFrame:
    """Group each exam's deduplicated failures into sessions, with no minimum session size."""
    with_micros_df = failures.withColumn("micros", unix_micros("fetched_at"))
    islands_df = with_island_start(
        with_micros_df, ["exam_id"], "micros", "micros", "response_id", gap_micros
    )
    sessions_df = islands_df.groupBy("exam_id", "stretch_start").agg(
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        count("*").alias("n_failures"),
        count_distinct("hallticket").alias("n_tickets"),
    )
    return sessions_df.drop("stretch_start")
