"""Read the tables of a published report."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched, count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr
from pyspark.sql.types import StructType

from resultframe.operators.positions import sort_by_file_position, with_stored_position
from resultframe.reports.headers import COMPACT, FIXED_COLUMNS, MEASURES
from resultframe.storage.table_set import TableSet

TABLE_NAMES = ("results", "grades", "marks", "raw")
SUBJECTS_TABLE = "subjects"

# Spark uses vectorized Parquet reads and codegen for this many columns, but falls back to row-based scans for hundreds.
_COLUMNS_PER_SCAN = 24


class StoredReport(TableSet):
    """A published report. Its manifest holds the original ``codes`` and ``extras`` for any escaped column names.

    Very wide tables are split into column groups named ``results``, ``results_2`` and so on. Each group contains all
    rows in order, repeats the ticket and id columns, and ends with a monotonically increasing row key. The read
    methods join the groups back into one table.
    """

    def read(
        self,
        name: str,
        manifest: dict | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a table, optionally selecting only ``columns``. Only the required column groups are opened."""
        manifest = manifest or self.published()
        if len(_list_column_groups(name, manifest)) > 1:
            return self._joined(name, manifest, columns)
        df = self._stored(name, manifest)
        return df if columns is None else df.select(*map(_quote_identifier, columns))

    def in_order(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Like ``read``, but return the rows in report order."""
        manifest = self.published()
        if len(_list_column_groups(name, manifest)) > 1:
            return self._joined(name, manifest, columns, in_order=True)
        df = self.read(name, manifest, columns)
        external_table = manifest.get("elsewhere", {}).get(name, {})
        if "order" not in external_table:
            return sort_by_file_position(df)
        keyed_df = self.spark.read.schema(
            f"{external_table['schema']}, {external_table['order']}"
        ).parquet(*external_table["paths"])
        return keyed_df.orderBy(
            *StructType.fromDDL(external_table["order"]).names
        ).select(*df.columns)

    def columns(self, name: str, manifest: dict | None = None) -> list[str]:
        """Return a table's stored column names in order, without reading any data."""
        manifest = manifest or self.published()
        first_group, *other_groups = (
            self._stored_names(group, manifest)
            for group in _list_column_groups(name, manifest)
        )
        if not other_groups:
            return first_group
        first_group_cols = set(first_group)
        group_size = manifest["columns_per_group"]
        remaining_cols = (
            column
            for group in other_groups
            for column in group
            if column not in first_group_cols
        )
        return [
            *first_group[: 1 + group_size],
            *remaining_cols,
            *first_group[1 + group_size : -1],
        ]

    def packed_results(self, manifest: dict | None = None) -> DataFrame:
        """Return ``results`` with a fixed, data-independent schema and each row's stored ``row_pos``.

        A compact report returns ``grades`` as an array in column order. A detailed report returns its subjects
        array, so it must have been published with ``list_subjects``. Both end with the ``extras`` array.
        """
        manifest = manifest or self.published()
        ids = manifest["ids"]
        n_codes = len(manifest["codes"])
        n_extras = len(manifest["extras"])
        _, *leading = (
            name.removeprefix("student.")
            for name in FIXED_COLUMNS[manifest["layout"]][0]
        )
        cells, n_leading = col("cells"), len(leading)
        if manifest["layout"] == COMPACT:
            cell_indices = range(n_leading + n_codes + 1 + n_extras)
            passthrough_cols = ids
            mark_cols = [
                F.slice(cells, n_leading + 1, n_codes).alias("grades"),
                cells[n_leading + n_codes].alias("result"),
            ]
        else:
            extras_start = n_leading + len(MEASURES) * n_codes
            cell_indices = [
                *range(n_leading),
                *range(extras_start, extras_start + n_extras),
            ]
            passthrough_cols = [*ids, SUBJECTS_TABLE]
            mark_cols = [SUBJECTS_TABLE]
        leading_cols = (cells[index].alias(name) for index, name in enumerate(leading))
        extras = F.slice(cells, len(cell_indices) - n_extras + 1, n_extras).alias(
            "extras"
        )
        packed = self._packed("results", manifest, cell_indices, passthrough_cols)
        return packed.select(
            *ids, "row_pos", "hallticket", *leading_cols, *mark_cols, extras
        )

    def packed_grades(self) -> DataFrame:
        """Return ``grades`` with its cells packed into one array, and each row's stored ``row_pos``."""
        manifest = self.published()
        packed = self._packed("grades", manifest, range(len(manifest["codes"])))
        return packed.select("hallticket", "row_pos", col("cells").alias("grades"))

    def account(self) -> DataFrame:
        """Read back each of the four tables and count its rows, columns and non-empty cells."""
        manifest = self.published()

        def compute_table_stats(name: str) -> DataFrame:
            columns, scans = self.columns(name, manifest), []
            projections = self._shares(name, manifest, columns)
            for df, group_cols in projections:
                quoted_cols = list(map(_quote_identifier, group_cols))
                is_vectorized = (
                    manifest["file_format"] == "parquet" and len(projections) == 1
                )
                batches = (
                    batched(quoted_cols, _COLUMNS_PER_SCAN)
                    if is_vectorized
                    else [quoted_cols]
                )
                scans += map(df.selectExpr, map(_count_non_empty_sql, batches))
            return reduce(DataFrame.union, scans).selectExpr(
                f"'{manifest['layout']}' AS layout",
                f"'{name}' AS table_name",
                f"count(*) div {len(scans)} AS n_rows",
                f"{len(columns)} AS n_columns",
                "coalesce(sum(n_filled), 0) AS n_filled",
            )

        return reduce(DataFrame.union, map(compute_table_stats, TABLE_NAMES))

    def _packed(
        self,
        name: str,
        manifest: dict,
        cell_indices: Sequence[int],
        passthrough_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Return row_pos, hallticket, ``passthrough_cols`` and a ``cells`` array of the value columns at ``cell_indices``."""
        value_cols = self.columns(name, manifest)[1:]
        unpacked_cols = ["hallticket", *passthrough_cols]
        packed_groups = []
        for group_index, (df, group_cols) in enumerate(
            self._shares(
                name, manifest, [*unpacked_cols, *(value_cols[i] for i in cell_indices)]
            )
        ):
            cells = _to_string_array(
                [
                    _quote_identifier(column)
                    for column in group_cols
                    if column not in unpacked_cols
                ]
            ).alias(f"cells{group_index}")
            join_key = (
                [col(_quote_identifier(df.columns[-1])).alias("key")]
                if column_group_name(name, 1) in manifest["tables"]
                else []
            )
            packed_groups.append(
                df.select(*(() if group_index else unpacked_cols), cells, *join_key)
            )
        joined = _join_column_groups(
            [with_stored_position(packed_groups[0], "row_pos"), *packed_groups[1:]]
        )
        return joined.withColumn(
            "cells",
            concat(
                *(f"cells{group_index}" for group_index in range(len(packed_groups)))
            ),
        )

    def _joined(
        self,
        name: str,
        manifest: dict,
        columns: Sequence[str] | None,
        in_order: bool = False,
    ) -> DataFrame:
        """Join a table's column groups. Each group is packed into one struct to keep the join and sort plans small."""
        columns = self.columns(name, manifest) if columns is None else columns
        packed_groups, field_paths = [], {}
        for group_index, (df, group_cols) in enumerate(
            self._shares(name, manifest, columns)
        ):
            struct_fields = ", ".join(
                f"{_quote_identifier(column)} AS c{index}"
                for index, column in enumerate(group_cols)
            )
            packed_groups.append(
                df.selectExpr(
                    f"{_quote_identifier(df.columns[-1])} AS key",
                    f"struct({struct_fields}) group{group_index}",
                )
            )
            field_paths |= {
                column: f"group{group_index}.c{index}"
                for index, column in enumerate(group_cols)
            }
        joined = _join_column_groups(packed_groups)
        return (
            (joined.orderBy("key") if in_order else joined)
            .selectExpr(*map(field_paths.get, columns))
            .toDF(*columns)
        )

    def _shares(
        self, name: str, manifest: dict, columns: Sequence[str]
    ) -> list[tuple[DataFrame, list[str]]]:
        """Return the fewest column groups that cover ``columns``, each paired with the columns to select from it."""
        cols_by_group = {
            group: set(self._stored_names(group, manifest))
            for group in _list_column_groups(name, manifest)
        }
        if unknown_cols := set(columns).difference(*cols_by_group.values()):
            raise KeyError(f"{name} has no columns {sorted(unknown_cols)}")
        group_specific_cols = set(columns) - set.intersection(*cols_by_group.values())
        projections, remaining_cols = [], list(dict.fromkeys(columns))
        for group in [
            group
            for group, group_cols in cols_by_group.items()
            if group_cols & group_specific_cols
        ] or [name]:
            group_cols = cols_by_group[group]
            projections.append(
                (
                    self._stored(group, manifest),
                    [column for column in remaining_cols if column in group_cols],
                )
            )
            remaining_cols = [
                column for column in remaining_cols if column not in group_cols
            ]
        return projections

    def _stored(self, name: str, manifest: dict) -> DataFrame:
        if external_table := manifest.get("elsewhere", {}).get(name):
            return self.spark.read.schema(external_table["schema"]).parquet(
                *external_table["paths"]
            )
        return super().read(name, manifest)

    def _stored_names(self, name: str, manifest: dict) -> list[str]:
        if name not in manifest["tables"]:
            return self._stored(name, manifest).columns
        return [field["name"] for field in manifest["tables"][name]["fields"]]


def column_group_name(table: str, group_index: int) -> str:
    """Return the stored name of a table's column group. ``group_index`` is zero-based."""
    return f"{table}_{group_index + 1}" if group_index else table


def _list_column_groups(table: str, manifest: dict) -> list[str]:
    return [
        table,
        *takewhile(
            manifest["tables"].get,
            (column_group_name(table, group_index) for group_index in count(1)),
        ),
    ]


def _join_column_groups(groups: list[DataFrame]) -> DataFrame:
    """Sort-merge join the groups. Sparse columns are far larger in memory than on disk, so they must not be broadcast."""
    return reduce(lambda left, right: left.join(right.hint("merge"), "key"), groups)


def _count_non_empty_sql(columns: Sequence[str]) -> str:
    """Return a SQL expression that counts the columns in a row that are neither null nor ''."""
    non_empty_checks = ", ".join(f"string({column}) != ''" for column in columns)
    return f"{len(columns)} - size(array_remove(array({non_empty_checks}), true)) AS n_filled"


def _quote_identifier(column: str) -> str:
    """Quote a stored column name, which may contain any character, as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def _to_string_array(columns: list[str]) -> Column:
    return expr(f"CAST(array({', '.join(columns)}) AS array<string>)")
