"""Base classes for streaming jobs: checkpointing, triggers and idempotent micro-batch processing."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from resultframe.operators.joins import filter_by_key_bounds
from resultframe.storage.loaded_table import MergeTable

DEFAULT_INTERVAL_SECONDS = 10


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and all its output under ``out``.

    On restart, Spark replays the last incomplete batch with the same batch ID. Each table writes a batch under a
    load ID derived from it and skips loads it has already committed, so input is processed exactly once.
    """

    # Disable only for jobs that read each batch a single time.
    caches_batches = True

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out = spark, str(out)

    def start(
        self, stream: DataFrame, interval_seconds: float = DEFAULT_INTERVAL_SECONDS
    ) -> StreamingQuery:
        """Start processing ``stream`` in the background with the given trigger interval."""
        return self._start(
            stream, processingTime=f"{int(interval_seconds * 1000)} milliseconds"
        )

    def drain(self, stream: DataFrame) -> Self:
        """Process all currently available input, then stop."""
        self._start(stream, availableNow=True).awaitTermination()
        return self

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run on the streaming DataFrame, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, load_id: str) -> None:
        """Write a micro-batch to the output tables. The batch is never empty."""

    def state_folder(self) -> str:
        """Return the directory for the checkpoint and any other state scoped to one pass over the input."""
        return self.out

    def _start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        writer = self.prepare(stream).writeStream.foreachBatch(self._on_batch)
        return (
            writer.option("checkpointLocation", f"{self.state_folder()}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        try:
            has_rows = (
                batch.persist().count() > 0
                if self.caches_batches
                else not batch.isEmpty()
            )
            if has_rows:
                self._take(batch, f"batch-{batch_id}")
        finally:
            batch.unpersist()

    def _take(self, batch: DataFrame, load_id: str) -> None:
        self.apply(batch, load_id)


class DeduplicatedResponseJob(StreamJob):
    """A streaming job that deduplicates its input on ``response_id``, however late a duplicate arrives.

    Seen IDs are stored in a table rather than the state store. A duplicate has the same ``fetched_at`` as its
    original, so a batch is checked only against files that overlap its time range. The batch's IDs are committed
    last, so a replay sees the same rows.
    """

    def _take(self, batch: DataFrame, load_id: str) -> None:
        seen_ids = MergeTable(
            self.spark,
            f"{self.state_folder()}/seen",
            "response_id bigint, fetched_at timestamp",
        )
        new_df = batch.dropDuplicates(["response_id"])
        if seen_ids.exists():
            new_df = new_df.join(
                filter_by_key_bounds(seen_ids.read(), batch, seen_ids.schema.names),
                "response_id",
                "anti",
            )
        try:
            if new_df.persist().count():
                self.apply(new_df, load_id)
                seen_ids.add(load_id, new_df)
        finally:
            new_df.unpersist()
