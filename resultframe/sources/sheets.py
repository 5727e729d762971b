"""Parse results sheets back into records. Each sheet is a CSV file with its own subject columns.

Spark's CSV reader requires a single schema for all files. Instead, each row is kept as an array of cells, and each
sheet's header maps the cells to subject codes. Large sheets are split across tasks: the parity of the quote count
before a block determines whether it starts inside a quoted cell.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    arrays_overlap,
    col,
    concat,
    explode,
    get,
    greatest,
    isnull,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from resultframe.operators.joins import with_auto_join_hint
from resultframe.reports.headers import (
    COMPACT,
    COMPACT_LEADING_COLUMNS,
    DETAILED,
    DETAILED_LEADING_COLUMNS,
    DETAILED_TRAILING_COLUMNS,
)
from resultframe.schemas import MARK_FIELDS
from resultframe.sources import blocks, items
from resultframe.sources.items import BLOCK_KEY, LoadedFiles
from resultframe.storage.scratch import checkpointed
from resultframe.storage.table_set import TableSet

# Match a row after its line break, and a cell after its comma. A row's closing quote may be in the next block.
_ROW_PATTERN = r'(?:\r\n?|\n)((?:"[^"]*+"?|[^"\r\n]++)*+)'
_CELL_PATTERN = r',("(?:[^"]++|"")*+"|[^,"]*+)'
_GRADE_PREFIX = "grade_"
_MEASURES = MARK_FIELDS[1:]


def load_sheets(spark: SparkSession, folder: str) -> LoadedFiles:
    """Load all sheets under ``folder``, compressed or not, using each path as the ``file_id``.

    A record has its ``sheet_layout``, the student fields, a mark for each code with a non-empty cell, result and
    status. Fields missing from the layout are null, and empty cells are ''. Blank lines are skipped. A file with an
    unrecognised header is NOT_A_SHEET, and one with a stray quote or a row with the wrong cell count is BROKEN.
    """
    whole_files, file_parts = blocks.whole_and_parts(blocks.read_folder(spark, folder))
    batches = items.single_batches(whole_files, _split_rows(lit(False))).withColumn(
        "header", _header()
    )
    if file_parts is not None:
        batches = batches.unionByName(_join_parts_into_batches(file_parts))
    loaded = items.load_batches(
        _read(_with_header_layout(batches)), has_parts=file_parts is not None
    )
    load_state = when(
        isnull("layout") & (col("load_state") == "BROKEN"), "NOT_A_SHEET"
    ).otherwise(col("load_state"))
    return replace(loaded, states=loaded.states.withColumn("load_state", load_state))


def import_sheets(spark: SparkSession, folder: str, output_dir: str) -> TableSet:
    """Import a folder of sheets, overwriting the ``records`` and ``files`` (state and error) tables in ``output_dir``."""
    loaded = load_sheets(spark, folder)
    column_renames = {
        "file_id": "path",
        "record_pos": "row_pos",
        "sheet_layout": "layout",
    }
    tables = {"records": loaded.records, "files": loaded.states.drop("n_skipped")}
    return TableSet(spark, output_dir).publish(
        {name: df.withColumnsRenamed(column_renames) for name, df in tables.items()}
    )


def _split_rows(in_quotes: Column) -> Column:
    prefixed_text = concat(when(in_quotes, '\n"').otherwise("\n"), "text")
    rows = regexp_extract_all(prefixed_text, lit(_ROW_PATTERN), 1)
    return transform(
        rows,
        lambda row, i: when(in_quotes & (i == 0), substr(row, lit(2))).otherwise(row),
    )


def _join_parts_into_batches(file_parts: DataFrame) -> DataFrame:
    n_quotes = octet_length("text") - octet_length(F.replace("text", lit('"')))
    quote_counts = file_parts.select(*BLOCK_KEY, n_quotes.alias("n_quotes"))
    quote_states = checkpointed(
        quote_counts.select(
            *BLOCK_KEY, (items.total_before("n_quotes") % 2 == 1).alias("in_quotes")
        )
    )
    batches = items.joined_batches(
        file_parts.join(with_auto_join_hint(quote_states), BLOCK_KEY),
        _split_rows(col("in_quotes")),
    )
    headers = checkpointed(
        batches.filter("first_item = 0").select("file_id", _header().alias("header"))
    )
    return batches.join(with_auto_join_hint(headers), "file_id")


def _header() -> Column:
    """Return the first row, or '' if it is clearly not a header: in other file formats it may span the whole file."""
    first_row = col("items")[0]
    return when(
        first_row.rlike(rf'\A\x{{FEFF}}?"?{COMPACT_LEADING_COLUMNS[0]}'), first_row
    ).otherwise("")


def _cells(row: Column) -> Column:
    """Split a row into raw cells, keeping their quotes."""
    return regexp_extract_all(concat(lit(","), row), lit(_CELL_PATTERN), 1)


def _unquote_cell(cell: Column) -> Column:
    unquoted = F.replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def _with_header_layout(batches: DataFrame) -> DataFrame:
    """Parse ``header`` to add ``layout`` (null if not a results sheet) and ``at``, a struct of column indices."""
    header_names = col("names")
    is_detailed = col("layout") == DETAILED

    def header_starts_with(expected_names: Sequence[str]) -> Column:
        return F.slice(header_names, 1, len(expected_names)) == lit(
            list(expected_names)
        )

    def find_column_index(name: Column, expected_index: Column) -> Column:
        first_index = array_position(header_names, name).cast("int") - 1
        return when(
            get(header_names, expected_index) == name, expected_index
        ).otherwise(first_index)

    def build_subject_indices(name: Column, index: Column) -> Column:
        detailed_code = when(
            name.startswith(_GRADE_PREFIX), substr(name, lit(len(_GRADE_PREFIX) + 1))
        )
        in_subject_range = (index >= len(COMPACT_LEADING_COLUMNS)) & (
            index < col("result_at")
        )
        measure_indices = (
            when(
                is_detailed,
                find_column_index(
                    concat(lit(f"{measure}_"), detailed_code), index + offset
                ),
            ).alias(measure)
            for offset, measure in enumerate(("credits", "subject"), 1)
        )
        code = when(is_detailed, detailed_code).when(in_subject_range, name)
        return when(
            code.isNotNull(),
            struct(code.alias("code"), index.alias("grade"), *measure_indices),
        )

    with_names = batches.withColumn(
        "names", transform(_cells(ltrim("header", lit("\ufeff"))), _unquote_cell)
    )
    # Use the last match: a subject code may also be 'result', but in a compact sheet no code follows the result column.
    with_result_index = with_names.withColumn(
        "result_at",
        array_max(transform(header_names, lambda name, i: when(name == "result", i))),
    )
    *cols_through_result, status_col = DETAILED_LEADING_COLUMNS
    has_detailed_cols = arrays_overlap(
        header_names, lit([status_col, *DETAILED_TRAILING_COLUMNS])
    )
    layout = when(
        header_starts_with(cols_through_result)
        & (col("result_at") < len(cols_through_result))
        & has_detailed_cols,
        DETAILED,
    )
    layout = layout.when(
        header_starts_with(COMPACT_LEADING_COLUMNS) & col("result_at").isNotNull(),
        COMPACT,
    )
    fixed_indices = {
        name.removeprefix("student."): lit(index)
        for index, name in enumerate(DETAILED_LEADING_COLUMNS)
    }
    column_indices = struct(
        *(fixed_indices[name].alias(name) for name in ("hallticket", "name", "father")),
        *(
            when(is_detailed, fixed_indices[name]).alias(name)
            for name in ("gender", "course")
        ),
        array_compact(transform(header_names, build_subject_indices)).alias("subjects"),
        col("result_at").alias("result"),
        when(
            is_detailed, find_column_index(lit(status_col), fixed_indices[status_col])
        ).alias("status"),
        size(header_names).alias("end"),
    )
    # Using explode stops the optimizer from inlining the struct downstream, where it would be recomputed for every row.
    return with_result_index.withColumn("layout", layout).select(
        *batches.columns, "layout", explode(array(column_indices)).alias("at")
    )


def _read(batches: DataFrame) -> DataFrame:
    column_indices = col("at")

    def build_record(cells: Column) -> Column:
        def get_values(indices: Column, *names: str) -> list[Column]:
            return [
                _unquote_cell(get(cells, indices[name])).alias(name) for name in names
            ]

        def has_any_value(subject: Column) -> Column:
            return greatest(
                *(~get(cells, subject[name]).isin("", '""') for name in _MEASURES)
            )

        def build_mark(subject: Column) -> Column:
            return struct(
                subject["code"].alias("code"), *get_values(subject, *_MEASURES)
            )

        marks = transform(
            F.filter(column_indices["subjects"], has_any_value), build_mark
        ).alias("marks")
        student_fields = get_values(
            column_indices, "hallticket", "name", "father", "gender", "course"
        )
        return struct(
            col("layout").alias("sheet_layout"),
            *student_fields,
            marks,
            *get_values(column_indices, "result", "status"),
        )

    def get_row_error(row: Column, cells: Column) -> Column:
        cell_count_error = concat(
            lit("a row has "),
            size(cells),
            lit(" cells under "),
            column_indices["end"],
            lit(" headers"),
        )
        has_stray_quote = array_join(cells, ",") != row
        return when(has_stray_quote, "a row has a stray quote").when(
            size(cells) != column_indices["end"], cell_count_error
        )

    data_rows = F.filter(
        "items", lambda row, i: (row != "") & (col("first_item") + i > 0)
    )
    with_rows = batches.withColumn("rows", when(col("layout").isNotNull(), data_rows))
    first_error = get(array_compact(zip_with("rows", "cells", get_row_error)), 0)
    return with_rows.withColumn("cells", transform("rows", _cells)).withColumns(
        {
            "fault": when(
                isnull("layout"), "the header is not that of a results sheet"
            ).otherwise(first_error),
            "records": transform("cells", build_record),
            "skipped": array().cast("array<struct<item_no:bigint,text:string>>"),
        }
    )
