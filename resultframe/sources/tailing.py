"""Tail JSON-lines files that may be created, appended to, truncated, rewritten or deleted.

Spark's file streaming source never rereads a file, so this module tracks a read offset per file in a state table. Each
poll reads only the bytes after that offset, provided a fingerprint of the first and last bytes before the offset still
matches. Otherwise all of the file's lines are retracted and it is reread from the start.

A longer replacement file could match the fingerprint and still differ in the middle. Each file therefore also has a
checksum of all its lines, verified when the file stops growing or immediately on request. Verification does not parse
the lines.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    expr,
    isnull,
    lit,
    max_by,
    when,
    xxhash64,
)

from resultframe.functions import file_bytes
from resultframe.functions.per_value import map_rows
from resultframe.operators.joins import with_auto_join_hint
from resultframe.session import core_count, create_local_df
from resultframe.sources import blocks, logs
from resultframe.storage.scratch import checkpointed
from resultframe.storage.table_set import TableSet

FINGERPRINT_BYTES = 2**16

# offset points just past the last complete line; n_lines and checksum cover the lines up to that offset.
_FILE_STATE_SCHEMA = (
    "log_id string, size bigint, changed_at bigint, offset bigint, fingerprint binary, n_lines bigint, "
    "checksum bigint, is_at_rest boolean, error string"
)


@dataclass(frozen=True)
class ChangeBatch:
    """The changes found by one poll. ``name`` is stable across redeliveries.

    ``lines`` holds the parsed new lines. If earlier lines were retracted, ``cuts`` holds each affected ``log_id``
    and the number of lines that remain valid (``n_kept``).
    """

    name: str
    lines: DataFrame
    cuts: DataFrame | None

    def withdrawn(self, stored_df: DataFrame) -> DataFrame:
        """Return the rows stored from earlier polls whose source line has been retracted."""
        return (
            stored_df.join(with_auto_join_hint(self.cuts), "log_id")
            .filter("line_no > n_kept")
            .drop("n_kept")
        )


class LogTail:
    """Delivers each file change once, redelivering it after a restart until it is acknowledged.

    State is stored under ``state_dir``.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self._looks = TableSet(spark, f"{state_dir}/looks")
        self._files = TableSet(spark, f"{state_dir}/files")

    def files(self) -> DataFrame:
        """Return each file's state as of the last acknowledged poll, with ``error`` set if it was not read cleanly."""
        return (
            self._files.read("files")
            if self._files.exists()
            else create_local_df(self.spark, _FILE_STATE_SCHEMA)
        )

    def pending(self) -> ChangeBatch | None:
        """Return the unacknowledged batch, if any."""
        version = self._looks.current()["number"]
        if version == self._files.current()["number"]:
            return None
        cuts_df = (
            self._looks.read("compared").filter("is_cut").select("log_id", "n_kept")
        )
        return ChangeBatch(
            f"look-{version}",
            self._looks.read("lines"),
            cuts_df if self._looks.published()["cuts"] else None,
        )

    def look(self, folders: Sequence[str], verify: bool = False) -> ChangeBatch | None:
        """Poll for changes and persist them. With ``verify``, also verify checksums of files that are still growing."""
        if self.pending():
            raise RuntimeError("the last look has not been acknowledged")
        diff_df = checkpointed(
            _compare_file_states(
                blocks.list_files(self.spark, folders), self.files(), verify
            )
        )
        flags = _aggregate_change_flags(diff_df)
        if not flags.is_news:
            return None
        if flags.is_in_doubt:
            diff_df = checkpointed(_verify_checksums(diff_df))
            flags = _aggregate_change_flags(diff_df)
        tables = {
            "lines": _read_new_lines(_plan_reads(diff_df)),
            "compared": _plan_reads(diff_df),
        }
        self._looks.publish(tables, notes={"cuts": bool(flags.is_cut)})
        return self.pending()

    def acknowledge(self) -> None:
        self._files.publish(
            {
                "files": _advance_file_states(
                    self._looks.read("compared"), self._looks.read("lines")
                )
            }
        )


def _compare_file_states(
    listing_df: DataFrame, state_df: DataFrame, verify: bool
) -> DataFrame:
    """Compare each file's stored state (``was``) with its current state (``now``).

    Only files that changed in this poll or the previous one are opened.
    """
    current_df = listing_df.selectExpr(
        "path AS log_id", "struct(size, changed_at) AS now"
    )
    joined_df = current_df.join(
        state_df.selectExpr("log_id", "struct(*) AS was"), "log_id", "full"
    ).selectExpr(
        "*",
        "was IS NULL OR NOT (now.size <=> was.size AND now.changed_at <=> was.changed_at) AS is_changed",
    )
    path_to_probe = expr(
        "CASE WHEN now IS NOT NULL AND (is_changed OR NOT was.is_at_rest) THEN log_id END"
    )
    probe_file = partial(file_bytes.look_again, window=FINGERPRINT_BYTES)
    probe_schema = "before binary, offset bigint, fingerprint binary"
    probed_df = joined_df.repartition(
        core_count(listing_df.sparkSession), "log_id"
    ).withColumn(
        "seen",
        map_rows(
            probe_file,
            probe_schema,
            path_to_probe,
            "now.size",
            expr("coalesce(was.offset, 0)"),
        ),
    )
    # An incomplete line may have ended mid-character; rereading the file from the start clears that error.
    is_same = expr(
        "was IS NOT NULL AND now IS NOT NULL AND (seen IS NULL OR seen.before <=> was.fingerprint "
        "AND seen.offset >= was.offset AND NOT (is_changed AND was.error IS NOT NULL AND NOT was.size <=> was.offset))"
    )
    # The fingerprint fully covers a short file, but cannot detect lines missed because of a transient read error.
    needs_checksum = col("was.offset") > when(
        isnull("was.error"), 2 * FINGERPRINT_BYTES
    ).otherwise(0)
    is_check_due = col("seen").isNotNull() & (
        lit(verify) | (col("now.size") <= col("was.size"))
    )
    return probed_df.withColumns(
        {"is_same": is_same, "is_in_doubt": is_same & needs_checksum & is_check_due}
    )


def _verify_checksums(diff_df: DataFrame) -> DataFrame:
    unverified_df = diff_df.filter("is_in_doubt")
    ranges_df = unverified_df.selectExpr(
        "log_id AS file_id", "log_id AS path", "0L AS first_byte", "was.offset AS size"
    )
    lines_df = logs.blocks_to_lines(blocks.read_files(ranges_df)).filter(
        "line IS NOT NULL"
    )
    checksums_df = lines_df.groupBy(col("file_id").alias("log_id")).agg(
        bit_xor(xxhash64("line_no", "line")).alias("sum")
    )
    is_same = expr(
        "CASE WHEN is_in_doubt THEN coalesce(sum, 0) = was.checksum ELSE is_same END"
    )
    return (
        diff_df.join(checksums_df, "log_id", "left")
        .withColumn("is_same", is_same)
        .drop("sum")
    )


def _plan_reads(diff_df: DataFrame) -> DataFrame:
    """Determine which files to read, from which offset, and which have lines to retract.

    An incomplete last line is reread together with the bytes appended to it.
    """
    return diff_df.selectExpr(
        "*",
        "seen IS NOT NULL AND (is_changed OR NOT is_same) AS is_read",
        "was IS NOT NULL AND (NOT is_same OR is_changed AND was.size > was.offset) AS is_cut",
        "if(is_same, was.offset, 0) AS first_byte",
        "if(is_same, was.n_lines, 0) AS n_kept",
    )


def _aggregate_change_flags(diff_df: DataFrame) -> Row:
    flagged_df = _plan_reads(diff_df).withColumn(
        "is_news", expr("is_read OR is_cut OR seen.fingerprint IS NOT NULL")
    )
    return flagged_df.agg(
        *(bool_or(flag).alias(flag) for flag in ("is_news", "is_in_doubt", "is_cut"))
    ).first()


def _read_new_lines(plan_df: DataFrame) -> DataFrame:
    ranges_df = plan_df.filter("is_read")
    ranges_df = ranges_df.selectExpr(
        "struct(log_id, n_kept) AS file_id", "log_id AS path", "first_byte", "now.size"
    )
    lines_df = logs.blocks_to_lines(blocks.read_files(ranges_df)).selectExpr(
        "file_id.log_id", "file_id.n_kept + line_no AS line_no", "line", "damage"
    )
    hashed_df = lines_df.withColumn(
        "checksum", when(col("line").isNotNull(), xxhash64("line_no", "line"))
    )
    return logs.nullify_accepted_text(logs.parse_lines(hashed_df))


def _advance_file_states(plan_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the state of each file after ``lines_df`` has been ingested."""
    totals_df = lines_df.groupBy("log_id").agg(
        F.max("line_no").alias("last_no"),
        bit_xor("checksum").alias("of_all"),
        max_by("checksum", "line_no").alias("of_last"),
        F.min("damage").alias("damage"),
    )
    joined_df = plan_df.filter("now IS NOT NULL").join(totals_df, "log_id", "left")
    files_df = joined_df.fillna(0, ["of_all", "of_last"]).selectExpr(
        "*",
        "coalesce(seen.offset, was.offset) AS offset",
        "is_read AND now.size > seen.offset AS is_unfinished",
    )
    return files_df.selectExpr(
        "log_id",
        "now.*",
        "offset",
        "if(seen IS NULL, was.fingerprint, seen.fingerprint) AS fingerprint",
        "if(offset = 0, 0, coalesce(last_no - if(is_unfinished, 1, 0), n_kept)) AS n_lines",
        "if(offset = 0, 0, if(is_same, was.checksum, 0) ^ of_all ^ if(is_unfinished, of_last, 0)) AS checksum",
        "NOT is_read AND (seen IS NULL OR seen.fingerprint IS NOT NULL) AS is_at_rest",
        "coalesce(damage, if(is_same, was.error, NULL)) AS error",
    )
