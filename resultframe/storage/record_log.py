"""Record logs stored as UTF-8 JSON-lines files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json
from pyspark.sql.types import StructType

from resultframe.functions.records import record_to_json
from resultframe.operators.joins import filter_by_key_bounds
from resultframe.operators.positions import sort_by_file_position, with_line_position
from resultframe.schemas import RECORD
from resultframe.session import create_local_df, run_concurrently
from resultframe.storage.output import CommitLog


class RecordLog(CommitLog):
    """An append-only log. Reading its files in path order yields its lines in log order.

    ``origin`` is a DDL schema of lineage columns stored on each line alongside the record, such as the
    originating request. Appends are named, idempotent and atomic: a committed append is skipped if repeated,
    and an interrupted one adds no lines, so jobs are safe to rerun.
    """

    def __init__(self, spark: SparkSession, path: str, origin: str = ""):
        super().__init__(spark, path)
        self._origin = StructType.fromDDL(origin).names if origin else []
        self._line_schema = f"{origin}, {RECORD}" if origin else RECORD

    def append(self, name: str, records: DataFrame, order: Sequence = ()) -> None:
        """Append ``records`` to the end of the log, sorted by ``order`` if given."""
        base_commit = self.current()
        if name not in _get_append_names(base_commit):
            self.commit(
                base_commit,
                [*base_commit["parts"], self._write(base_commit, name, records, order)],
            )

    def append_unseen(self, records: DataFrame, keys: Sequence[str]) -> None:
        """Append the records whose unique ``keys`` no earlier call has appended, sorted by those keys.

        Each append stores its keys alongside its lines, and both become visible only on commit.
        """
        base_commit = self.current()
        if key_paths := [
            self.folder.path_of(part["keys"])
            for part in base_commit["parts"]
            if "keys" in part
        ]:
            existing_keys_df = self.spark.read.schema(
                records.select(*keys).schema
            ).parquet(*key_paths)
            records = records.join(
                filter_by_key_bounds(existing_keys_df, records, keys),
                list(keys),
                "anti",
            )
        if records.isEmpty():
            return
        folder = self.new_folder(base_commit)
        part = {
            "folder": folder,
            "files": f"{folder}/lines",
            "keys": f"{folder}/keys",
            "name": folder,
        }
        run_concurrently(
            self.spark,
            lambda: records.orderBy(*keys)
            .select(self._line())
            .write.text(self.folder.path_of(part["files"])),
            lambda: records.select(*keys).write.parquet(
                self.folder.path_of(part["keys"])
            ),
        )
        self.commit(base_commit, [*base_commit["parts"], part])

    def replace(self, records: DataFrame, order: Sequence) -> None:
        """Overwrite the entire log with ``records``."""
        base_commit = self.current()
        self.commit(
            base_commit,
            [self._write(base_commit, "snapshot", records, order)],
            keep_replaced=False,
        )

    def clear(self) -> None:
        self.commit(self.current(), [], keep_replaced=False)

    def line_folders(self) -> list[str]:
        """Return the directories containing the lines of all committed appends, in log order."""
        return [self.folder.path_of(part["files"]) for part in self.current()["parts"]]

    def records(self, position: str | None = None) -> DataFrame:
        """Return each line's origin and record columns, with the raw line as ``json``.

        If ``position`` is given, add the line number as a column with that name.
        """
        paths = self.line_folders()
        if not paths:
            lines_df = create_local_df(
                self.spark,
                f"value string, {position} bigint" if position else "value string",
            )
        else:
            lines_df = self.spark.read.text(paths, recursiveFileLookup=True)
            lines_df = with_line_position(lines_df, position) if position else lines_df
        return self._parsed(lines_df)

    def records_in_order(self) -> DataFrame:
        """Like ``records``, but in line order. The log must have been written. Lines are sorted before parsing."""
        return self._parsed(
            sort_by_file_position(
                self.spark.read.text(self.line_folders(), recursiveFileLookup=True)
            )
        )

    def _parsed(self, lines_df: DataFrame) -> DataFrame:
        parsed_df = lines_df.withColumn(
            "_record", from_json("value", self._line_schema, {"mode": "FAILFAST"})
        )
        return parsed_df.select("_record.*", *lines_df.columns).withColumnRenamed(
            "value", "json"
        )

    def _line(self) -> Column:
        return record_to_json(*self._origin).alias("value")

    def _write(
        self, base_commit: dict, name: str, records: DataFrame, order: Sequence
    ) -> dict:
        folder = self.new_folder(base_commit)
        (records.orderBy(*order) if order else records).select(self._line()).write.text(
            self.folder.path_of(folder)
        )
        return {"folder": folder, "files": folder, "name": name}


def _get_append_names(commit: dict) -> set[str]:
    return {part["name"] for part in commit["parts"]}
