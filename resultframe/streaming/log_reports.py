"""Maintain a live compact report from JSON-lines logs, either streamed as rows or tailed from a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr
from pyspark.sql.streaming import StreamingQuery

from resultframe.functions.records import ticket_column
from resultframe.operators.positions import with_position
from resultframe.session import create_local_df, run_concurrently
from resultframe.sources import logs
from resultframe.sources.tailing import ChangeBatch, LogTail
from resultframe.storage.folder import Folder, require_folder
from resultframe.storage.loaded_table import MergeTable, SnapshotTable
from resultframe.storage.record_log import RecordLog
from resultframe.storage.scratch import checkpointed
from resultframe.streaming.job import DEFAULT_INTERVAL_SECONDS
from resultframe.streaming.reporting import PACKED_RESULTS, LiveReport


class LiveLogReport(LiveReport):
    """Builds a live report from rows of ``log_id``, ``line_no`` and ``line``, quarantining rejected lines."""

    def __init__(self, spark: SparkSession, out: str, log_id_type: str = "bigint"):
        self._keys = f"log_id {log_id_type}, line_no bigint"
        super().__init__(spark, out, self._keys, has_extras=True)
        self._rejects = MergeTable(
            spark, f"{out}/rejects", f"{self._keys}, reason string, line string"
        )
        self._withdrawn = SnapshotTable(
            spark, f"{out}/withdrawn", f"{self._keys}, hallticket string"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return logs.nullify_accepted_text(logs.parse_lines(stream))

    def apply(self, batch: DataFrame, load_id: str) -> None:
        self.revise(ChangeBatch(load_id, batch, cuts=None))

    def revise(self, changes: ChangeBatch) -> None:
        """Apply inserted and deleted lines. The report is refreshed only if records changed."""

        def update_rejects() -> None:
            delete_keys = changes.cuts and changes.withdrawn(
                self._rejects.read()
            ).select(*logs.LINE_KEY)
            self._rejects.add(
                changes.name, logs.rejected_lines(changes.lines), delete_keys
            )

        def refresh_report() -> None:
            records = logs.filter_accepted_lines(changes.lines)
            deleted_df = self._withdrawn_records(changes)
            if deleted_df is not None or not records.isEmpty():
                self.refresh(records, changes.name, deleted_df)

        run_concurrently(self.spark, update_rejects, refresh_report)

    def results(self) -> DataFrame:
        """Return the current report's packed ``results``, or an empty DataFrame if there is no report."""
        if self.report.exists():
            return self.report.packed_results()
        return create_local_df(
            self.spark, f"{self._keys}, {PACKED_RESULTS}, extras array<string>"
        )

    def rejects(self) -> DataFrame:
        return self._rejects.read()

    def _withdrawn_records(self, changes: ChangeBatch) -> DataFrame | None:
        """Snapshot and return the records to delete, or None if there are none.

        The snapshot is written before any table changes, because a replay could otherwise not distinguish these
        records from their replacements.
        """
        if changes.cuts is None:
            return None
        self._withdrawn.replace(
            changes.name,
            changes.withdrawn(
                self._shown.read().select(*logs.LINE_KEY, ticket_column())
            ),
        )
        deleted_df = self._withdrawn.read()
        return None if deleted_df.isEmpty() else deleted_df


class LogFolderReport:
    """Keeps ``live.report`` in sync with the current contents of the JSON-lines files under ``folder``.

    Files may be created, appended to, truncated, rewritten or deleted, even while the job is stopped. No report exists
    while they contain no records. For a ``RecordLog``, such as the one page ingest writes, only committed appends
    are read.
    """

    def __init__(self, spark: SparkSession, folder: str, out: str):
        self.spark = spark
        self._folder = require_folder(spark, folder)
        self.live = LiveLogReport(spark, out, log_id_type="string")
        self._tail = LogTail(spark, f"{out}/tail")
        self._has_looked = False

    def start(
        self, interval_seconds: float = DEFAULT_INTERVAL_SECONDS
    ) -> StreamingQuery:
        """Poll for changes in the background at the given interval."""
        ticks = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = ticks.writeStream.foreachBatch(lambda batch, batch_id: self.poll())
        writer = writer.option("checkpointLocation", f"{self.live.out}/checkpoint")
        return writer.trigger(
            processingTime=f"{int(interval_seconds * 1000)} milliseconds"
        ).start()

    def poll(self, verify: bool = False) -> None:
        """Finish any interrupted change batch, then apply all new changes.

        ``verify`` checks the full contents of files that are still growing. The first poll after startup always does.
        """
        self._take(self._tail.pending())
        log = RecordLog(self.spark, self._folder)
        folders = log.line_folders() if log.has_begun() else [self._folder]
        self._take(self._tail.look(folders, verify or not self._has_looked))
        self._has_looked = True

    def results(self) -> DataFrame:
        """Return the packed ``results``, keyed by ``log_file`` (relative to the folder) and zero-based ``record_pos``."""
        results_df = checkpointed(self.live.results())
        prefix = Folder(self.spark, self._folder).full_path() + "/"
        log_file = substr("log_id", lit(len(prefix) + 1)).alias("log_file")
        numbered_df = with_position(results_df, "record_pos", ["line_no"], ["log_id"])
        return numbered_df.select(
            log_file, "record_pos", *results_df.drop(*logs.LINE_KEY).columns
        )

    def unusable_files(self) -> DataFrame:
        """Return the files that could not be fully read, each with its ``error``."""
        return logs.select_damaged_files(self._tail.files())

    def _take(self, changes: ChangeBatch | None) -> None:
        if changes is not None:
            self.live.revise(changes)
            self._tail.acknowledge()
