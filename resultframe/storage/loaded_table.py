"""Incrementally loaded Parquet tables. Loads are named and idempotent: repeating one is a no-op."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from resultframe.operators.joins import filter_by_incoming_keys, filter_by_key_bounds
from resultframe.session import create_local_df
from resultframe.storage.folder import Folder
from resultframe.storage.output import CommitLog

Transform = Callable[[DataFrame], DataFrame]

BUCKET = "bucket"
# Compacting parts that have reached this size would barely improve read performance.
FULL_PART_BYTES = 2**25


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class IncrementalTable(CommitLog):
    """A table stored as parts, each containing one or more complete loads.

    If the last column is named ``bucket``, parts are partitioned by it, so filters on it benefit from
    partition pruning.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema)
        self._has_buckets = self.schema.names[-1] == BUCKET

    def loads(self) -> list[str]:
        return _get_load_names(self.current()["parts"])

    def read(self) -> DataFrame:
        return self._scan(self.current()["parts"])

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )

    def _store(
        self, base_commit: dict, kept: list[dict], rows: DataFrame, loads: list[str]
    ) -> None:
        part = {"folder": self.new_folder(base_commit), "loads": loads}
        writer = (
            rows.hint("rebalance", BUCKET).write.partitionBy(BUCKET)
            if self._has_buckets
            else rows.write
        )
        writer.parquet(self.folder.path_of(part["folder"]))
        self.commit(base_commit, [*kept, part])

    def _scan(self, parts: list[dict]) -> DataFrame:
        return self._scan_paths(self.paths(parts))

    def _scan_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, self.schema)
        read_parquet = self.spark.read.schema(self.schema).parquet
        return (
            reduce(DataFrame.union, map(read_parquet, paths))
            if self._has_buckets
            else read_parquet(*paths)
        )


class AppendTable(IncrementalTable):
    """An append-only table that stores each load as its own part."""

    def add(self, load_name: str, rows: DataFrame) -> None:
        base_commit = self.current()
        if load_name not in _get_load_names(base_commit["parts"]):
            self._store(
                base_commit, base_commit["parts"], self._conformed(rows), [load_name]
            )

    def add_unseen(self, rows: DataFrame, key: str) -> None:
        """Append, as a new load, any rows whose unique ``key`` is not yet in the table."""
        n_loads = len(self.loads())
        if n_loads:
            rows = rows.join(
                filter_by_key_bounds(self.read().select(key), rows, [key]), key, "anti"
            )
        if not rows.isEmpty():
            self.add(f"load-{n_loads}", rows)

    def loads_missing_from(self, downstream_table: IncrementalTable) -> list[str]:
        """Return the names of the loads that ``downstream_table`` has not processed yet."""
        processed_loads = set(downstream_table.loads())
        return [
            load_name for load_name in self.loads() if load_name not in processed_loads
        ]

    def read_load(self, load_name: str) -> DataFrame:
        return self._scan(
            [part for part in self.current()["parts"] if load_name in part["loads"]]
        )


class SnapshotTable(IncrementalTable):
    """A small table that is fully overwritten by each load."""

    def replace(self, load_name: str, rows: DataFrame) -> None:
        base_commit = self.current()
        if load_name not in _get_load_names(base_commit["parts"]):
            self._store(base_commit, [], self._conformed(rows), [load_name])


class MergeTable(IncrementalTable):
    """A keyed table into which each load is upserted.

    ``merge`` reduces rows to one per key and must give the same result however they were grouped before, as when
    keeping the latest record or summing counts. To avoid rewriting a large table for every small load, a load is
    compacted only with recent parts that contain no more loads than it has accumulated so far. After n loads, each
    row has been rewritten at most log2(n) times, and about as many parts remain to be merged on read.
    Without ``merge``, all rows are retained and only small parts are compacted.

    Each part is sorted by ``sort_by``, so adjacent keys are clustered in few files and are cheap to replace.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Transform = _identity,
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self._merge, self._sort_by = merge, sort_by

    def add(
        self,
        load_name: str,
        rows: DataFrame,
        replaced_keys: DataFrame | None = None,
        transform: Transform = _identity,
    ) -> None:
        """Upsert ``rows`` after deleting the stored rows that match ``replaced_keys``.

        In older parts, only files containing a replaced key are rewritten; their other rows move to the new part.
        ``transform`` derives the rows to store from ``rows``. It must preserve row order, so that the input can be
        sorted before it is expanded.
        """
        if replaced_keys is not None and self._has_buckets:
            raise ValueError("keys cannot be replaced in a table with buckets")
        base_commit = self.current()
        if load_name in _get_load_names(base_commit["parts"]):
            return
        retained_parts, parts_to_compact = _split_parts_for_compaction(
            base_commit["parts"], self._is_full
        )
        stale_files = (
            self._files_holding(replaced_keys, retained_parts)
            if retained_parts and replaced_keys is not None
            else []
        )
        rewrite_paths = [
            *self.paths(parts_to_compact),
            *map(self.folder.path_of, stale_files),
        ]
        if self._sort_by and self._merge is _identity and not rewrite_paths:
            output_df = self._conformed(transform(rows.orderBy(*self._sort_by)))
        else:
            existing_df = _exclude_keys(self._scan_paths(rewrite_paths), replaced_keys)
            merged_df = self._merged(
                existing_df.unionByName(self._conformed(transform(rows)))
            )
            output_df = (
                merged_df.orderBy(*self._sort_by) if self._sort_by else merged_df
            )
        self._store(
            base_commit,
            [_retire_files(part, stale_files) for part in retained_parts],
            output_df,
            [*_get_load_names(parts_to_compact), load_name],
        )

    def paths(self, parts: list[dict]) -> list[str]:
        """Return each part's directory, or its active files if some have been retired."""
        return [
            self.folder.path_of(name)
            for part in parts
            for name in self._entries_of(part)
        ]

    def read(self, key_filter: Transform = lambda rows: rows) -> DataFrame:
        """Return one row per key. ``key_filter`` restricts the stored rows to a subset of keys before merging."""
        parts = self.current()["parts"]
        df = key_filter(self._scan(parts))
        return self._merged(df) if len(parts) > 1 else df

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self._merge(rows).select(*self.schema.names)

    def _is_full(self, part: dict) -> bool:
        """Return whether a part is large enough to skip compaction.

        Parts that must be merged on read, or scanned separately because of their buckets, are eligible for
        compaction at any size, as are parts with retired files.
        """
        if self._merge is not _identity or self._has_buckets or part.get("retired"):
            return False
        return (
            Folder(self.spark, self.folder.path_of(part["folder"])).size()
            >= FULL_PART_BYTES
        )

    def _entries_of(self, part: dict) -> list[str]:
        if not (retired_files := set(part.get("retired", ()))):
            return [part["folder"]]
        files = (
            f"{part['folder']}/{name}" for name in self.folder.names_in(part["folder"])
        )
        return [
            file
            for file in files
            if file.endswith(".parquet") and file not in retired_files
        ]

    def _files_holding(self, keys: DataFrame, parts: list[dict]) -> list[str]:
        """Return the files that contain any of ``keys``, as paths relative to the table directory.

        Only the key columns are read, and data outside the key bounds is skipped.
        """
        if not (paths := self.paths(parts)):
            return []
        file_col = regexp_extract(
            "_metadata.file_path", r"data/[^/]+/[^/]+\z", 0
        ).alias("_file")
        matched_df = filter_by_incoming_keys(
            self._scan_paths(paths).select(*keys.columns, file_col),
            keys,
            keys.columns,
            ["_file"],
        )
        return sorted(
            name for (name,) in matched_df.select("_file").distinct().collect()
        )


def _retire_files(part: dict, files: list[str]) -> dict:
    """Return ``part`` with any of its files that appear in ``files`` marked as retired."""
    part_files = [file for file in files if file.startswith(f"{part['folder']}/")]
    return (
        part | {"retired": [*part.get("retired", ()), *part_files]}
        if part_files
        else part
    )


def _exclude_keys(rows: DataFrame, keys: DataFrame | None) -> DataFrame:
    return rows if keys is None else rows.join(keys, keys.columns, "anti")


def _split_parts_for_compaction(
    parts: list[dict], is_full: Callable[[dict], bool]
) -> tuple[list, list]:
    """Split ``parts`` into those to retain and the trailing ones to compact with a new load."""
    retained, to_compact = list(parts), []
    while (
        retained
        and len(retained[-1]["loads"]) <= len(_get_load_names(to_compact)) + 1
        and not is_full(retained[-1])
    ):
        to_compact.insert(0, retained.pop())
    return retained, to_compact


def _get_load_names(parts: list[dict]) -> list[str]:
    return [load_name for part in parts for load_name in part["loads"]]
