"""Extract records from scraped result pages.

HTML is parsed before any shuffle, so only the extracted fields are ever shuffled.
"""

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from resultframe.functions import markup
from resultframe.functions.per_value import map_texts_with_factory
from resultframe.functions.records import (
    empty_marks,
    placeholder_student,
    ticket_column,
)
from resultframe.operators.joins import salted_join
from resultframe.operators.picking import last_per_key
from resultframe.schemas import MARK_FIELDS, NO_RESULT, STUDENT_FIELDS
from resultframe.storage.scratch import checkpointed

# Zero-based (row, cell) index of each student field in the site's student table.
_STUDENT_CELL_POSITIONS = {
    "hallticket": (1, 1),
    "gender": (1, 3),
    "name": (2, 1),
    "father": (2, 3),
    "course": (3, 1),
}


@dataclass(frozen=True)
class PageLayout:
    """Marker text, element ids and cell positions of a results page. The defaults match the standard site."""

    marker: str = "Personal Details"
    student_table: str = "AutoNumber3"
    marks_table: str = "AutoNumber4"
    result_table: str = "AutoNumber5"
    student_cells: dict[str, tuple[int, int]] = field(
        default_factory=_STUDENT_CELL_POSITIONS.copy
    )
    first_mark_row: int = 2
    result_cell: tuple[int, int] = (2, 2)

    @property
    def table_ids(self) -> list[str]:
        return [self.student_table, self.marks_table, self.result_table]

    def has_marker(self) -> Column:
        return col("html").contains(self.marker)


DEFAULT_PAGE_LAYOUT = PageLayout()


def is_answered() -> Column:
    """Return whether a request returned HTML without an error, regardless of HTTP status."""
    return col("error").isNull() & col("html").isNotNull()


def has_bad_status() -> Column:
    return ~col("http_status").eqNullSafe(200)


def deduplicate_responses(df: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per ``response_id``."""
    return df.dropDuplicates(["response_id"])


def extract_table_cells(responses: DataFrame, table_ids: list[str]) -> DataFrame:
    """Return one row per page, table and table row, with the text of each cell."""
    pages = responses.filter(col("html").isNotNull())
    grids = deduplicate_responses(
        pages.select(
            "response_id", _scan(col("html"), table_ids)["grids"].alias("grids")
        )
    )
    tables = grids.select(
        "response_id", inline(arrays_zip(lit(table_ids).alias("table_id"), "grids"))
    )
    return tables.select(
        "response_id", "table_id", posexplode("grids").alias("row_pos", "cells")
    )


def parse_responses(
    responses: DataFrame,
    layout: PageLayout = DEFAULT_PAGE_LAYOUT,
    with_element_ids: bool = False,
) -> DataFrame:
    """Parse ``html`` into ``student``, ``marks``, ``result`` and ``verdict``. Keeps all rows and supports streaming.

    The first three are null unless the page has the marker and all five student cells. ``verdict`` names
    the first missing page element, and is null for a failed request. Pages without the marker are parsed
    only if ``with_element_ids`` is set.
    """
    should_parse = (
        is_answered() if with_element_ids else is_answered() & layout.has_marker()
    )
    scanned = responses.withColumn(
        "_page", _scan(when(should_parse, col("html")), layout.table_ids)
    )
    student_grid, marks_grid, result_grid = (
        get("_page.grids", index) for index in range(3)
    )

    is_accepted = col("student").isNotNull()
    parsed = scanned.withColumn(
        "student",
        when(layout.has_marker(), _build_student_struct(student_grid, layout)),
    ).withColumns(
        {
            "marks": when(is_accepted, _marks(marks_grid, layout)),
            "result": when(is_accepted, _get_cell(result_grid, *layout.result_cell)),
        }
    )
    verdict = (
        when(~is_answered(), None)
        .when(~layout.has_marker(), "NO_MARKER")
        .when(student_grid.isNull(), "NO_STUDENT_TABLE")
        .when(~is_accepted, "NO_STUDENT_CELL")
        .when(size("marks") == 0, "NO_MARKS")
        .when(col("result").isNull(), "NO_RESULT_CELL")
        .otherwise("COMPLETE")
    )
    parsed = parsed.withColumn("verdict", verdict)
    if with_element_ids:
        parsed = parsed.withColumn("element_ids", array_join("_page.ids", ","))
    return parsed.drop("html", "_page")


def filter_marked_pages(
    responses: DataFrame, layout: PageLayout = DEFAULT_PAGE_LAYOUT
) -> DataFrame:
    """Keep responses that may contain a result, using a substring check to avoid parsing the rest."""
    return responses.filter(is_answered() & layout.has_marker())


def get_accepted_pages(
    responses: DataFrame, layout: PageLayout = DEFAULT_PAGE_LAYOUT
) -> DataFrame:
    """Return the deliveries that parse into a record, with ``hallticket`` renamed to ``requested``."""
    parsed = parse_responses(filter_marked_pages(responses, layout), layout)
    return parsed.filter(col("student").isNotNull()).withColumnRenamed(
        "hallticket", "requested"
    )


def classify_responses(
    responses: DataFrame, layout: PageLayout = DEFAULT_PAGE_LAYOUT
) -> DataFrame:
    """Add the ``outcome`` and the record to log for each delivery.

    SAVED rows have the parsed record, NO_RESULT rows a placeholder for the ``requested`` ticket, and ERROR rows no record.
    """
    parsed = parse_responses(responses, layout).withColumnRenamed(
        "hallticket", "requested"
    )
    outcome = (
        when(col("verdict").isNull(), "ERROR")
        .when(col("student").isNotNull(), "SAVED")
        .otherwise(NO_RESULT)
    )
    is_no_result = col("outcome") == NO_RESULT
    return (
        parsed.withColumn("outcome", outcome)
        .withColumns(
            {
                "student": when(
                    is_no_result, placeholder_student("requested")
                ).otherwise(col("student")),
                "marks": when(is_no_result, empty_marks()).otherwise(col("marks")),
                "status": when(is_no_result, NO_RESULT),
            }
        )
        .drop("verdict")
    )


def is_logged() -> Column:
    """Return whether the outcome has a record or placeholder to log."""
    return col("outcome") != "ERROR"


def key_by_displayed_ticket(accepted_pages: DataFrame) -> DataFrame:
    """Key accepted pages by the ticket displayed on the page."""
    return accepted_pages.select(
        "exam_id",
        ticket_column(),
        "response_id",
        "fetched_at",
        "student.name",
        "marks",
        "result",
    )


def newest_results(shown: DataFrame) -> DataFrame:
    """Return the most recently fetched page for each exam and student."""
    return last_per_key(shown, ["exam_id", "hallticket"], ["fetched_at", "response_id"])


def get_latest_marks(accepted_pages: DataFrame) -> DataFrame:
    """Return one row per mark from the most recently fetched page for each exam and student."""
    latest_pages = newest_results(
        key_by_displayed_ticket(accepted_pages).drop("name", "result")
    )
    marks = latest_pages.select(
        "exam_id",
        "hallticket",
        "response_id",
        posexplode("marks").alias("mark_pos", "mark"),
    )
    return marks.select("exam_id", "hallticket", "mark_pos", "response_id", "mark.*")


def audit_layouts(
    responses: DataFrame, layout: PageLayout = DEFAULT_PAGE_LAYOUT
) -> DataFrame:
    """Count pages by exam, verdict and element ids, with an example response id for each group."""
    parsed = parse_responses(
        responses.filter(is_answered()), layout, with_element_ids=True
    )
    pages = parsed.select(
        "response_id", "exam_id", "verdict", "element_ids", "http_status"
    ).distinct()
    return pages.groupBy("exam_id", "verdict", "element_ids").agg(
        count("*").alias("n_pages"),
        count_if(has_bad_status()).alias("n_bad_status"),
        F.min("response_id").alias("example_id"),
    )


def find_ticket_mismatches(accepted_pages: DataFrame) -> DataFrame:
    """Find pages whose displayed and requested tickets differ, and flag whether the correct page was ever captured."""
    displayed_ticket = col("student.hallticket").alias("shown")
    pages = checkpointed(
        accepted_pages.select("response_id", "exam_id", "requested", displayed_ticket)
    )
    mismatches = pages.filter(col("requested") != col("shown")).distinct()
    captured_tickets = pages.select(
        "exam_id", col("shown").alias("requested"), lit(True).alias("recovered")
    ).distinct()
    joined = salted_join(
        mismatches, captured_tickets, ["exam_id", "requested"], ["response_id"], "left"
    )
    return joined.select(
        *pages.columns, col("recovered").isNotNull().alias("recovered")
    )


def _scan(html: Column, table_ids: list[str]) -> Column:
    return map_texts_with_factory(
        partial(markup.page_reader, table_ids), markup.PAGE_TYPE, html
    )


def _get_cell(grid: Column, row_index: int, cell_index: int) -> Column:
    return get(get(grid, row_index), cell_index)


def _build_student_struct(grid: Column, layout: PageLayout) -> Column:
    cells = [
        _get_cell(grid, *layout.student_cells[name]).alias(name)
        for name in STUDENT_FIELDS
    ]
    return when(concat(*cells).isNotNull(), struct(*cells))


def _marks(grid: Column, layout: PageLayout) -> Column:
    rows = F.filter(
        grid,
        lambda cells, row_index: (row_index >= layout.first_mark_row)
        & (size(cells) >= len(MARK_FIELDS)),
    )
    marks = transform(
        rows,
        lambda cells: struct(
            *(cells[i].alias(name) for i, name in enumerate(MARK_FIELDS))
        ),
    )
    return coalesce(marks, empty_marks())
