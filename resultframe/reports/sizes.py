"""In-memory size estimates for report tables, used to choose the partition count for joins and sorts."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    count,
    lit,
    map_values,
    size,
)

from resultframe.operators.sizing import MARK_BYTES, RECORD_BYTES

# Every cell takes a fixed-width slot. Non-null cells also store their string data.
_SLOT_BYTES = 8
_TEXT_BYTES = 16


def estimate_record_bytes(records: DataFrame) -> int:
    """Estimate the total size of the records in bytes, reading only their subject codes."""
    n_records, n_marks = records.agg(
        count("*"), F.sum(array_size("marks.code"))
    ).first()
    return n_records * RECORD_BYTES + (n_marks or 0) * MARK_BYTES


@dataclass(frozen=True)
class ReportSize:
    """Estimated bytes of the record fields, the marks, and one measure's cells at ticket and record level."""

    fields: int
    marks: int
    ticket_cells: int
    record_cells: int

    @classmethod
    def of(cls, tickets: DataFrame, n_codes: Column) -> Self:
        """Estimate sizes from the output of ``marks.group_marks_by_ticket`` and the number of codes in each row's report."""
        n_records = col("n_records")
        n_marks = aggregate(
            map_values("first_marks")["n_marks"],
            lit(0).cast("long"),
            lambda acc, x: acc + x,
        )
        cell_bytes = n_codes * _SLOT_BYTES + size("first_marks") * _TEXT_BYTES
        sizes = (
            n_records * RECORD_BYTES,
            n_marks * MARK_BYTES,
            cell_bytes,
            n_records * cell_bytes,
        )
        return cls(*(total or 0 for total in tickets.agg(*map(F.sum, sizes)).first()))

    @property
    def records(self) -> int:
        return self.fields + self.marks

    def join(self, n_measures: int) -> int:
        return self.fields + self.ticket_cells * n_measures

    def results(self, n_measures: int) -> int:
        return self.fields + self.record_cells * n_measures
