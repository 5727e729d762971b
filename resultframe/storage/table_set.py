"""Sets of named tables that are overwritten together atomically."""

from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from resultframe.session import run_concurrently
from resultframe.storage.output import CommitLog

# These CSV options preserve leading and trailing whitespace, quotes, line breaks and the null vs. '' distinction.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS}
READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "multiLine": True, "lineSep": "\n", "nullValue": "\x00"},
}


class TableSet(CommitLog):
    """The output tables of one job, such as a report or a cleaned table and its quarantine table."""

    def publish(
        self,
        tables: dict[str, DataFrame],
        file_format: str = "parquet",
        notes: dict | None = None,
        keep_replaced: bool = False,
        **options,
    ) -> Self:
        """Write all ``tables``, then atomically replace the previously published version.

        ``notes`` is stored as metadata, and ``options`` such as ``partitionBy`` are passed to Spark's writer.
        ``keep_replaced`` retains the previous version on disk for in-flight readers.
        """
        base_commit = self.current()
        self.commit(
            base_commit,
            [
                {
                    **(notes or {}),
                    **self._write(base_commit, tables, file_format, **options),
                }
            ],
            keep_replaced,
        )
        return self

    def exists(self) -> bool:
        return bool(self.current()["parts"])

    def withdraw(self) -> None:
        """Unpublish all tables. The last version remains on disk for in-flight readers."""
        if self.exists():
            self.commit(self.current(), [])

    def published(self) -> dict:
        """Return the manifest of the latest published tables, including their notes."""
        parts = self.current()["parts"]
        if not parts:
            raise FileNotFoundError(f"no complete output at {self.folder.path}")
        return parts[-1]

    def path_of(self, name: str, manifest: dict | None = None) -> str:
        """Return a table's directory, for tools that read its files directly."""
        return self.folder.path_of(f"{(manifest or self.published())['folder']}/{name}")

    def read(self, name: str, manifest: dict | None = None) -> DataFrame:
        """Read one table. Pass the same ``manifest`` to read several tables from a consistent snapshot."""
        part = manifest or self.published()
        file_format = part["file_format"]
        schema = StructType.fromJson(part["tables"][name])
        df = self.spark.read.load(
            self.path_of(name, part), file_format, schema, **READ_OPTIONS[file_format]
        )
        return df if df.columns == schema.names else df.select(*schema.names)

    def _write(
        self,
        base_commit: dict,
        tables: dict[str, DataFrame],
        file_format: str = "parquet",
        **options,
    ) -> dict:
        if file_format not in WRITE_OPTIONS:
            raise ValueError(
                f"file_format must be one of {sorted(WRITE_OPTIONS)}, not {file_format!r}"
            )
        folder = self.new_folder(base_commit)

        def write_table(name: str) -> None:
            writer = tables[name].write.options(**WRITE_OPTIONS[file_format])
            writer.save(self.folder.path_of(f"{folder}/{name}"), file_format, **options)

        run_concurrently(self.spark, *(partial(write_table, name) for name in tables))
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        return {"folder": folder, "file_format": file_format, "tables": schemas}
