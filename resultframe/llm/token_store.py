"""Store a corpus as one stream of token ids, using directly addressable codes for random access to any id.

``segments/`` holds the stream in order. A segment contains a few whole documents with their ids, lengths and code
levels, stored as one uncompressed Parquet row so that Spark can commit the files on any file system. ``shards/`` is
written last and records the stream offset at which each write task's segments start.
"""

import zlib
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    crc32,
    explode,
    expr,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from resultframe.llm.batches import Batches, lengths_to_offsets, find_run_bounds
from resultframe.llm.direct_codes import LEVEL_TYPE, access, decode, encode
from resultframe.llm.expressions import text_or_empty
from resultframe.llm.rows import saved
from resultframe.llm.tokens import sanitize_docs, encode_batches, broadcast_tokenizer
from resultframe.operators.joins import with_auto_join_hint
from resultframe.session import create_local_df

SEGMENT_TOKENS = 2**18
_MAX_RANGES = 256
_SEGMENT_SCHEMA = f"shard int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, levels array<{LEVEL_TYPE}>"
_SHARD_SCHEMA = "shard int, shard_start long"
# Segment rows are few and large, so the writer must check the row group size after every row.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


class TokenStore:
    """Reader and writer for the token stream stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def write(
        self, docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 0
    ) -> Self:
        """Encode and write whole texts in ascending doc_id order, each followed by ``end_id``. Fails if the store exists.

        Null text is treated as empty, so only ``end_id`` is stored. Null doc_ids sort last, rows with the same doc_id
        are ordered by the CRC-32 of their text and then by text, and duplicate rows are all stored. Other columns are
        ignored. Empty input produces a store with no documents or positions.
        """
        sort_keys = [asc_nulls_last("doc_id"), col("tie")]
        partitioned = docs.select(
            "doc_id", "text", crc32(text_or_empty()).alias("tie")
        ).repartitionByRange(*sort_keys)
        schema = StructType.fromDDL(_SEGMENT_SCHEMA)
        tokenizer = broadcast_tokenizer(self.spark, tokenizer_file)
        to_segments = partial(
            _encode_segments, tokenizer, end_id, SEGMENT_TOKENS, to_arrow_schema(schema)
        )
        segments = sanitize_docs(
            partitioned.sortWithinPartitions(*sort_keys, "text")
        ).mapInArrow(to_segments, schema)
        segments.write.options(**_WRITE_OPTIONS).parquet(f"{self.path}/segments")

        shard_sizes = sorted(
            self._read("segments", _SEGMENT_SCHEMA)
            .groupBy("shard")
            .sum("n_tokens")
            .collect()
        )
        shard_starts = zip(
            (shard for shard, _ in shard_sizes),
            accumulate((size for _, size in shard_sizes), initial=0),
        )
        create_local_df(self.spark, _SHARD_SCHEMA, list(shard_starts)).coalesce(
            1
        ).write.parquet(f"{self.path}/shards")
        return self

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Decode every document, returning doc_id, start, n_tokens, ids_crc32 and, if ``with_ids`` is set, ids.

        ``start`` is the document's token offset in the stream. The checksum covers its ids as 32-bit little-endian
        integers.
        """
        schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
            ", ids array<long>" if with_ids else ""
        )
        return self._segments().mapInArrow(partial(_decode_segments, with_ids), schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct in-range ``position`` without decoding adjacent tokens.

        The scan is pruned to the files of the relevant shards unless the positions span more than ``_MAX_RANGES``
        segment-sized buckets.
        """
        bucket = expr(f"position DIV {SEGMENT_TOKENS}").alias("cell")
        requested = saved(
            positions.groupBy(bucket).agg(
                collect_set(col("position").cast("long")).alias("positions")
            )
        )
        ranges_df = requested.where("cell IS NOT NULL").select(
            array_min("positions"), array_max("positions")
        )
        ranges = ranges_df.take(_MAX_RANGES + 1)
        candidates = self._segments(
            self._holding(ranges) if len(ranges) <= _MAX_RANGES else "true"
        )
        buckets = expr(
            f"sequence(start DIV {SEGMENT_TOKENS}, (start + n_tokens - 1) DIV {SEGMENT_TOKENS})"
        )
        segments = candidates.select(
            "start", "n_tokens", "levels", explode(buckets).alias("cell")
        )
        joined = segments.join(with_auto_join_hint(requested), "cell")
        return joined.mapInArrow(_lookup_segment_tokens, "position long, token_id long")

    def _holding(self, ranges: Sequence[tuple[int, int]]) -> str:
        """Build a SQL predicate on file name, shard and offset that selects segments overlapping the position ranges."""
        shards = sorted(self._read("shards", _SHARD_SCHEMA).collect())
        predicates = []
        file_prefixes = set()
        starts = [start for _, start in shards]
        for first, last in ranges:
            for shard, start in shards[
                max(bisect_right(starts, first) - 1, 0) : bisect_right(starts, last)
            ]:
                predicates.append(
                    f"shard = {shard} AND offset <= {last - start} AND offset + n_tokens > {first - start}"
                )
                file_prefixes.add(f"part-{shard:05d}-")
        return f"_metadata.file_name RLIKE '^({'|'.join(sorted(file_prefixes))})' AND ({' OR '.join(predicates) or 'false'})"

    def _segments(self, condition: str = "true") -> DataFrame:
        # The shard table has only one row per write task, so it is safe to broadcast.
        shards = broadcast(self._read("shards", _SHARD_SCHEMA))
        segments = (
            self._read("segments", _SEGMENT_SCHEMA)
            .where(condition)
            .join(shards, "shard")
        )
        return segments.withColumn("start", col("shard_start") + col("offset"))

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")


def _encode_segments(
    tokenizer: Broadcast,
    end_id: int,
    segment_tokens: int,
    schema: pa.Schema,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    shard, offset = TaskContext.get().partitionId(), 0
    for doc_ids, ids, bounds in encode_batches(tokenizer.value, end_id, batches):
        for start, end in pairwise(find_run_bounds(bounds[:-1] // segment_tokens)):
            token_ids = ids[bounds[start] : bounds[end]]
            location = {"shard": shard, "offset": offset, "n_tokens": len(token_ids)}
            doc_index = {
                "doc_ids": doc_ids[start:end].to_pylist(),
                "lengths": np.diff(bounds[start : end + 1]),
            }
            yield pa.RecordBatch.from_pylist(
                [{**location, **doc_index, "levels": encode(token_ids)}], schema
            )
            offset += len(token_ids)


def _iter_segments(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield from batch.slice(row, 1).to_pylist()


def _decode_segments(with_ids: bool, batches: Batches) -> Iterator[pa.RecordBatch]:
    for segment in _iter_segments(batches):
        ids, bounds = decode(
            segment["levels"], segment["n_tokens"]
        ), lengths_to_offsets(segment["lengths"])
        columns = {
            "doc_id": pa.array(segment["doc_ids"], pa.int64()),
            "start": segment["start"] + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids_crc32": pa.array(
                [zlib.crc32(ids[start:end]) for start, end in pairwise(bounds)],
                pa.int64(),
            ),
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                bounds.astype(np.int32), ids.astype(np.int64)
            )
        yield pa.record_batch(columns)


def _lookup_segment_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
    for segment in _iter_segments(batches):
        offsets = np.array(segment["positions"], np.int64) - segment["start"]
        offsets = offsets[(offsets >= 0) & (offsets < segment["n_tokens"])]
        ids = access(segment["levels"], offsets)
        yield pa.record_batch(
            {"position": offsets + segment["start"], "token_id": ids.astype(np.int64)}
        )
