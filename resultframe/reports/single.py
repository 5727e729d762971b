"""Build a single wide report over all input records, pivoted by subject code."""

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass
from itertools import batched
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
)

from resultframe.functions.literals import collection_literal
from resultframe.functions.records import record_to_json, ticket_column
from resultframe.functions.text import null_to_empty
from resultframe.operators.joins import salted_join
from resultframe.operators.sizing import sort_sized
from resultframe.reports import headers
from resultframe.reports.headers import COMPACT, DETAILED, FIXED_COLUMNS
from resultframe.reports.marks import (
    has_marks,
    find_hot_tickets,
    explode_report_marks,
    ticket_marks,
    lookup_map_values,
)
from resultframe.reports.sizes import ReportSize
from resultframe.reports.stored import (
    SUBJECTS_TABLE,
    TABLE_NAMES,
    StoredReport,
    column_group_name,
)
from resultframe.schemas import MARK_FIELDS
from resultframe.session import run_concurrently
from resultframe.storage.scratch import checkpointed

COLUMNS_PER_GROUP = 1_000


@dataclass(frozen=True)
class _WideTable:
    """Rows with cells packed in arrays, plus the name and SQL expression of each column between hallticket and ``ids``."""

    rows: DataFrame
    columns: dict[str, str]
    ids: Sequence[str] = ()

    def whole(self) -> DataFrame:
        return self._select(self.rows, self.columns, self.ids)

    def in_groups(self, name: str, *trailing_cols: str) -> dict[str, DataFrame]:
        """Return the table with ``trailing_cols`` appended, split into column groups if very wide (see ``StoredReport``)."""
        groups = [
            dict(group) for group in batched(self.columns.items(), COLUMNS_PER_GROUP)
        ]
        if len(groups) <= 1:
            return {
                name: self._select(self.rows, self.columns, [*self.ids, *trailing_cols])
            }
        (row_key,) = headers.escape_column_names(
            ["row_key"], [*self.columns, *self.ids]
        ).values()
        keyed_df = checkpointed(
            self.rows.withColumn(row_key, monotonically_increasing_id())
        )
        return {
            column_group_name(name, group_index): self._select(
                keyed_df,
                group,
                [*self.ids, *(() if group_index else trailing_cols), row_key],
            )
            for group_index, group in enumerate(groups)
        }

    @staticmethod
    def _select(
        df: DataFrame, column_exprs: dict[str, str], trailing_cols: Sequence[str]
    ) -> DataFrame:
        quoted = (f"`{name}`" for name in trailing_cols)
        return df.selectExpr("hallticket", *column_exprs.values(), *quoted).toDF(
            "hallticket", *column_exprs, *trailing_cols
        )


class Report:
    """Builds the four report tables: ``results``, ``grades``, ``marks`` and ``raw``.

    The compact layout has one grade column per code, ordered common, labs, uncommon, and uses '' for missing
    values. The detailed layout has grade, credits and subject columns per code, ordered by frequency, and
    preserves nulls. If the records have a ``leftovers`` column, it also includes all their other fields.

    ``records`` is scanned several times, so it should be materialized. ``order`` names the columns that define
    log order. The ``ids`` columns are appended to ``results`` so that each row can be traced to its source.
    Callers that maintain the first marks incrementally can pass them as ``tickets``, with the schema of
    ``marks.group_marks_by_ticket``. Set ``in_order`` for presorted records to skip the sort for ``marks`` and ``raw``.
    """

    def __init__(
        self,
        records: DataFrame,
        order: Sequence[str],
        layout: str = COMPACT,
        ids: Sequence[str] = (),
        tickets: DataFrame | None = None,
        in_order: bool = False,
    ):
        if layout not in FIXED_COLUMNS:
            raise ValueError(
                f"layout must be {COMPACT!r} or {DETAILED!r}, not {layout!r}"
            )
        self.records = records
        self.order = list(order)
        self.layout = layout
        self.ids = list(ids)
        self._log = records if in_order else None
        self._tickets = (
            ticket_marks(records, order, self._measures)
            if tickets is None
            else checkpointed(tickets)
        )
        header = headers.build_report_headers(self._tickets, records).withColumn(
            "banded", headers.banded(col("ranked"))
        )
        (self._header,), self._hot_tickets, self._leftovers = run_concurrently(
            records.sparkSession,
            header.collect,
            lambda: find_hot_tickets(self._tickets),
            lambda: (
                headers.get_unknown_field_names(records, order)
                if "leftovers" in records.columns
                else []
            ),
        )
        self._size = ReportSize.of(self._tickets, lit(len(self.codes)))

    @property
    def codes(self) -> list[str]:
        """The subject codes in the order of their columns in ``results``."""
        return [
            entry.code
            for entry in (
                self._header.banded if self.layout == COMPACT else self._header.ranked
            )
        ]

    @property
    def extras(self) -> list[str]:
        """The extra fields appended to ``results``: upper-case ones in the compact layout, otherwise all of them."""
        return self._header.extras if self.layout == COMPACT else self._leftovers

    def as_compact(self) -> Self:
        """Return a copy of the report in the compact layout, without recomputing the first marks."""
        compact = copy(self)
        compact.layout = COMPACT
        return compact

    def with_stored_log(self) -> Self:
        """Return a copy with its records sorted, serialized to JSON and checkpointed, for reuse across layouts."""
        sorted_records = (
            sort_sized(self.records, self.order, self._size.records)
            if self._log is None
            else self._log
        )
        report = copy(self)
        report._log = checkpointed(
            sorted_records.select(
                struct(ticket_column()).alias("student"),
                "marks",
                raw_text(sorted_records),
            )
        )
        return report

    def results(self) -> DataFrame:
        """Return one row per record, sorted by ticket, with that ticket's first marks across all records."""
        return self._results().whole()

    def grades(self) -> DataFrame:
        """Return one row per ticket with marks and one column per code, both sorted as strings. Missing marks are null."""
        return self._grades().whole()

    def marks(self) -> DataFrame:
        """Return one row per mark in log order, including duplicates."""
        if self._log is None:
            return long_marks(self.records, self.order, n_bytes=self._size.records)
        return explode_report_marks(self._log).drop("mark_pos")

    def raw(self) -> DataFrame:
        """Return each full record as JSON in log order."""
        if self._log is None:
            return build_raw_records(
                self.records, self.order, n_bytes=self._size.records
            )
        return self._log.select(raw_text(self._log))

    def pivot(self) -> DataFrame:
        """Return one row per ticket with marks, unsorted, with the subject columns of ``results``."""
        return self._pivot(self._cells(), self._measures, self.codes).whole()

    def publish(
        self,
        store: StoredReport,
        file_format: str = "parquet",
        tables: Sequence[str] = TABLE_NAMES,
        list_subjects: bool = False,
        elsewhere: dict[str, dict] | None = None,
        **extra_tables: DataFrame,
    ) -> StoredReport:
        """Overwrite the report in ``store``, along with any ``extra_tables`` such as rejects.

        ``list_subjects`` appends each row's marks to a detailed Parquet ``results`` as one array column.
        ``elsewhere`` holds the paths, schema and sort order of external tables managed by a live report.
        When it is set, the previous version stays readable.
        """
        builders = {
            "results": lambda: self._results(list_subjects).in_groups(
                "results", *[SUBJECTS_TABLE] * list_subjects
            ),
            "grades": lambda: self._grades().in_groups("grades"),
            "marks": lambda: {"marks": self.marks()},
            "raw": lambda: {"raw": self.raw()},
        }
        outputs = {
            name: df
            for table_name in tables
            for name, df in builders[table_name]().items()
        }
        metadata = {
            "layout": self.layout,
            "codes": self.codes,
            "extras": self.extras,
            "ids": self.ids,
        }
        metadata |= {
            "columns_per_group": COLUMNS_PER_GROUP,
            "elsewhere": elsewhere or {},
        }
        return store.publish(
            outputs | extra_tables, file_format, metadata, bool(elsewhere)
        )

    @property
    def _measures(self) -> list[str]:
        return ["grade"] if self.layout == COMPACT else list(headers.MEASURES)

    def _results(self, list_subjects: bool = False) -> _WideTable:
        """Build ``results``. Subjects stay in arrays through the join and sort, and expand to columns only at the end."""
        leading, trailing = FIXED_COLUMNS[self.layout]
        trailing = (
            ()
            if self.layout == DETAILED and "leftovers" in self.records.columns
            else trailing
        )
        fixed_aliases = {
            name: f"_fixed{index}"
            for index, name in enumerate([*leading[1:], *trailing])
        }
        passthrough_cols = [
            col(name).alias(alias) for name, alias in fixed_aliases.items()
        ]
        if self.extras:
            extras_map = col("extras" if self.layout == COMPACT else "leftovers")
            passthrough_cols.append(
                lookup_map_values(
                    extras_map, collection_literal(self.extras, "array<string>")
                ).alias("extras")
            )
        flattened = self.records.select(
            ticket_column(), *dict.fromkeys([*self.order, *self.ids]), *passthrough_cols
        )
        ticket_cells = self._cells().hint("merge")
        n_bytes = self._size.join(len(self._measures))
        joined = salted_join(
            flattened,
            ticket_cells,
            ["hallticket"],
            self.order,
            "left",
            self._hot_tickets,
            n_bytes,
        )
        if self.layout == COMPACT:
            joined = joined.withColumn("hallticket", null_to_empty("hallticket"))
        sort_keys = [
            *headers.ticket_sort_keys(lit(self._header.is_numeric)),
            *self.order,
        ]
        sorted_df = sort_sized(
            joined, sort_keys, self._size.results(len(self._measures))
        )
        if list_subjects:
            cells = arrays_zip(
                collection_literal(self.codes, "array<string>").alias("code"),
                *MARK_FIELDS[1:],
            )
            graded_marks = F.filter(cells, lambda mark: mark["grade"].isNotNull())
            sorted_df = sorted_df.withColumn(
                SUBJECTS_TABLE, coalesce(graded_marks, array())
            )

        subject_exprs = self._subject_columns(self._measures, self.codes)
        reserved = [*leading, *trailing, *self.ids]
        reserved += [SUBJECTS_TABLE] if self.layout == DETAILED else []
        escaped_names = headers.escape_column_names(
            [*subject_exprs, *self.extras], reserved
        )
        colliding_extras = [name for name in self.extras if name in subject_exprs]
        escaped_extras = escaped_names | headers.escape_column_names(
            colliding_extras, [*reserved, *escaped_names.values()]
        )
        column_exprs = {
            **{name: fixed_aliases[name] for name in leading[1:]},
            **{escaped_names[name]: expr for name, expr in subject_exprs.items()},
            **{name: fixed_aliases[name] for name in trailing},
            **{
                escaped_extras[name]: f"extras[{index}]"
                for index, name in enumerate(self.extras)
            },
        }
        if self.layout == COMPACT:
            column_exprs = {
                name: f"coalesce({expr}, '')" for name, expr in column_exprs.items()
            }
        return _WideTable(sorted_df, column_exprs, self.ids)

    def _grades(self) -> _WideTable:
        return self._pivot(
            self._cells(in_ticket_order=True), ["grade"], sorted(self.codes)
        )

    def _cells(self, in_ticket_order: bool = False) -> DataFrame:
        """Return one row per ticket with marks, with one array per measure aligned to ``codes``."""
        cells = lookup_map_values(
            col("first_marks"), collection_literal(self.codes, "array<string>")
        )
        tickets = self._tickets.filter(has_marks())
        if in_ticket_order:
            tickets = sort_sized(tickets, ["hallticket"], self._size.marks)
        aligned = tickets.withColumn("cells", cells)
        return aligned.select(
            "hallticket", *(f"cells.{measure}" for measure in self._measures)
        )

    def _pivot(
        self, cells: DataFrame, measures: list[str], codes: list[str]
    ) -> _WideTable:
        column_exprs = self._subject_columns(measures, codes)
        escaped_names = headers.escape_column_names(
            list(column_exprs), sum(FIXED_COLUMNS[self.layout], ())
        )
        return _WideTable(
            cells, {escaped_names[name]: expr for name, expr in column_exprs.items()}
        )

    def _subject_columns(self, measures: list[str], codes: list[str]) -> dict[str, str]:
        """Map each subject column name to the SQL expression that extracts its value from ``_cells``."""
        code_positions = {code: position for position, code in enumerate(self.codes)}
        return {
            (
                code if self.layout == COMPACT else f"{measure}_{code}"
            ): f"{measure}[{code_positions[code]}]"
            for code in codes
            for measure in measures
        }


def long_marks(
    records: DataFrame,
    order: Sequence[str],
    partition_cols: Sequence[str] = (),
    n_bytes: int = 0,
) -> DataFrame:
    """Return one row per mark in log order. Sorting before the explode shuffles far fewer rows."""
    marks = explode_report_marks(
        sort_sized(records, [*partition_cols, *order], n_bytes), *partition_cols, *order
    )
    # The explode hides the ordering from a writer that partitions by report. It would re-sort by the partition
    # columns alone, and that sort is not stable once it spills.
    return (
        marks.sortWithinPartitions(*partition_cols, *order, "mark_pos")
        if partition_cols
        else marks
    ).drop(*order, "mark_pos")


def build_raw_records(
    records: DataFrame,
    order: Sequence[str],
    partition_cols: Sequence[str] = (),
    n_bytes: int = 0,
) -> DataFrame:
    """Return the records as JSON in log order."""
    return sort_sized(records, [*partition_cols, *order], n_bytes).select(
        *partition_cols, raw_text(records)
    )


def raw_text(records: DataFrame) -> Column:
    """Return the record as a ``json`` column. Records read from JSON keep their original text, including unknown fields."""
    return col("json") if "json" in records.columns else record_to_json().alias("json")
