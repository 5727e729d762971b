"""Explode marks into long format and select the first mark per student and code, which is the one reports show."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from resultframe.functions.records import ticket_column
from resultframe.functions.text import null_to_empty
from resultframe.operators.joins import hot_keys_from_counts, salt_hot_keys
from resultframe.operators.picking import first_per_key
from resultframe.schemas import MARK_FIELDS
from resultframe.sources.tables import repartition_if_small
from resultframe.storage.scratch import checkpointed


def explode_raw_marks(
    records: DataFrame, *keep_cols: str, fields: Sequence[str] = MARK_FIELDS
) -> DataFrame:
    """Return one row per mark with ``keep_cols``, ``mark_pos``, ``hallticket`` and ``fields``, preserving nulls."""
    # Zip individual fields instead of exploding the whole array so the scan can prune unused nested fields.
    zipped_fields = arrays_zip(
        *(col(f"marks.{field}").alias(field) for field in fields)
    )
    exploded = records.select(
        *keep_cols,
        ticket_column(),
        posexplode(zipped_fields).alias("mark_pos", "_mark"),
    )
    return exploded.select(*keep_cols, "mark_pos", "hallticket", "_mark.*")


def explode_report_marks(
    records: DataFrame, *keep_cols: str, fields: Sequence[str] = MARK_FIELDS
) -> DataFrame:
    """Explode marks like ``explode_raw_marks``, but fill null tickets and fields with '', as reports do."""
    return explode_raw_marks(records, *keep_cols, fields=fields).fillna(
        "", ["hallticket", *fields]
    )


def count_marks_by_code(records: DataFrame, *by: str) -> DataFrame:
    """Return each code's mark count, including duplicates, and the ``seq`` of the first record containing it."""
    marks = explode_report_marks(records, *by, "seq", fields=["code"])
    return marks.groupBy(*by, "code").agg(
        count("*").alias("n_marks"), F.min("seq").alias("first_seq")
    )


def first_marks(
    records: DataFrame,
    order: Sequence[str],
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``measures`` and sort keys of the first mark per ticket and code, even if blank, plus ``n_marks``.

    Each record is counted once in ``n_records``, under a null code if it has no marks.
    """
    fields = ["code", *measures]
    mark_arrays = _select_mark_arrays(records, fields, *by, *order)
    exploded_mark = posexplode_outer(arrays_zip(*fields)).alias("mark_pos", "mark")
    marks = repartition_if_small(mark_arrays, *by, "hallticket").select(
        *by, "hallticket", *order, lit(1).alias("n_marks"), exploded_mark
    )
    position = col("mark_pos")
    field_exprs = {
        name: when(position.isNotNull(), null_to_empty(f"mark.{name}"))
        for name in fields
    }
    with_counts = marks.withColumns(
        {**field_exprs, "n_records": when(position > 0, 0).otherwise(col("n_marks"))}
    )
    return merge_first_marks(with_counts.drop("mark"), order, by)


def merge_first_marks(
    marks: DataFrame, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Merge partial ``first_marks`` results, keeping the earliest mark per ticket and code and summing the counts."""
    aggregations = {name: F.sum(name) for name in ("n_marks", "n_records")}
    return first_per_key(
        marks, ["hallticket", *by, "code"], [*order, "mark_pos"], **aggregations
    )


def group_marks_by_ticket(
    earliest_marks: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ticket with ``n_records`` and ``first_marks``, a map from code to measures and ``n_marks``.

    The map has at most one entry per report column, regardless of how many records the ticket has.
    """
    entries = collect_list(
        when(col("code").isNotNull(), struct("code", struct(*measures, "n_marks")))
    )
    aggregations = map_from_entries(entries).alias("first_marks"), F.sum(
        "n_records"
    ).alias("n_records")
    return earliest_marks.groupBy(*by, "hallticket").agg(*aggregations)


def ticket_marks(
    records: DataFrame,
    order: Sequence[str],
    measures: Sequence[str],
    by: Sequence[str] = (),
    with_places: bool = False,
) -> DataFrame:
    """Compute and checkpoint the same rows as ``group_marks_by_ticket`` directly from the records.

    If ``with_places`` is set, each mark also includes its ``order`` columns and ``mark_pos``.

    Raw marks are never exploded into rows. Records are shuffled once and grouped by ticket, and the first marks are
    selected within each ticket's small array. Hot tickets are salted, aggregated per salt bucket and then merged.
    """
    key_cols = [*by, "hallticket"]
    fields = ["code", *measures]
    output_fields = [*measures, *order, "mark_pos"] if with_places else measures
    mark_arrays = _select_mark_arrays(records, fields, *by, *order)
    salted = salt_hot_keys(mark_arrays, key_cols, order)
    input_df, group_cols = (
        (mark_arrays, key_cols) if salted is None else (salted, [*key_cols, "lot"])
    )

    def to_sortable_mark(mark: Column, position: Column) -> Column:
        code, *values = (null_to_empty(mark[name]).alias(name) for name in fields)
        return struct(code, *order, position.alias("mark_pos"), *values)

    sorted_marks = sort_array(
        flatten(collect_list(transform(arrays_zip(*fields), to_sortable_mark)))
    )
    aggregated = (
        input_df.repartition(*group_cols)
        .groupBy(*group_cols)
        .agg(sorted_marks.alias("marks"), count("*").alias("n_records"))
    )
    run_starts_sql = "filter(transform(marks, (mark, i) -> i), i -> i = 0 OR marks[i].code != marks[i - 1].code) AS starts"
    with_run_starts = aggregated.selectExpr("*", run_starts_sql)

    def build_first_marks_sql(element_sql: str) -> str:
        """Build SQL for an array of ``element_sql`` evaluated once per code.

        In ``element_sql``, ``marks[i]`` is the code's first mark and ``next`` is the exclusive end index of its marks.
        """
        return f"zip_with(starts, slice(array_append(starts, size(marks)), 2, size(starts)), (i, next) -> {element_sql})"

    def build_struct_sql(*names: str) -> str:
        return f"struct({', '.join(f'marks[i].{name} AS {name}' for name in names)}, bigint(next - i) AS n_marks)"

    entries_sql = build_first_marks_sql(
        f"struct(marks[i].code, {build_struct_sql(*output_fields)})"
    )
    select_exprs = [
        *key_cols,
        f"map_from_entries({entries_sql}) AS first_marks",
        "n_records",
    ]
    if salted is None:
        return checkpointed(with_run_starts.selectExpr(*select_exprs))
    bucket_marks_sql = f"IF(lot IS NULL, NULL, {build_first_marks_sql(build_struct_sql(*fields, *order, 'mark_pos'))}) AS of_lot"
    partial_results = checkpointed(
        with_run_starts.selectExpr(*select_exprs, bucket_marks_sql)
    )
    exploded = partial_results.filter("of_lot IS NOT NULL").select(
        *key_cols, "n_records", posexplode_outer("of_lot")
    )
    bucket_first_marks = exploded.selectExpr(
        *key_cols, "col.*", "IF(pos > 0, 0, n_records) AS n_records"
    )
    merged_hot_tickets = checkpointed(
        group_marks_by_ticket(
            merge_first_marks(bucket_first_marks, order, by), output_fields, by
        )
    )
    return (
        partial_results.filter("of_lot IS NULL")
        .drop("of_lot")
        .unionByName(merged_hot_tickets)
    )


def merge_tickets(tickets: DataFrame, order: Sequence[str]) -> DataFrame:
    """Merge the ``ticket_marks`` results of a few record batches, each computed with ``with_places=True``.

    A ticket has one row per batch regardless of its record count, and its maps are zipped without being exploded.
    """

    def merge_marks(code: Column, left: Column, right: Column) -> Column:
        left_sort_key, right_sort_key = (
            struct(*(mark[name].alias(name) for name in order))
            for mark in (left, right)
        )
        n_marks = left["n_marks"] + right["n_marks"]
        earliest_mark = (
            when(right_sort_key < left_sort_key, right)
            .otherwise(left)
            .withField("n_marks", n_marks)
        )
        return when(n_marks.isNull(), coalesce(left, right)).otherwise(earliest_mark)

    aggregations = collect_list("first_marks").alias("maps"), F.sum("n_records").alias(
        "n_records"
    )
    aggregated = (
        tickets.repartition("hallticket").groupBy("hallticket").agg(*aggregations)
    )
    first_map = col("maps")[0]
    remaining_maps = F.slice("maps", lit(2), size("maps"))
    merged_map = aggregate(
        remaining_maps,
        first_map,
        lambda acc, marks: map_zip_with(acc, marks, merge_marks),
    )
    return aggregated.select("hallticket", merged_map.alias("first_marks"), "n_records")


def _select_mark_arrays(
    records: DataFrame, fields: Sequence[str], *keep_cols: str
) -> DataFrame:
    return records.select(
        *keep_cols,
        null_to_empty(ticket_column()).alias("hallticket"),
        *(f"marks.{name}" for name in fields),
    )


def has_marks() -> Column:
    return size("first_marks") > 0


def find_hot_tickets(tickets: DataFrame, by: Sequence[str] = ()) -> dict[int, int]:
    """Find the hot keys of the source records from the output of ``group_marks_by_ticket``.

    That output counts null tickets as '', so the count for '' is applied to both keys.
    """
    ticket = col("hallticket")
    key_variants = when(ticket == "", array(ticket, lit(None))).otherwise(array(ticket))
    return hot_keys_from_counts(
        tickets.withColumn("hallticket", explode(key_variants)),
        [*by, "hallticket"],
        "n_records",
    )


def lookup_map_values(mapping: Column, keys: Column) -> Column:
    """Return the values of ``mapping`` in the order of ``keys``, which must be distinct, with null for missing keys.

    Zipping two maps takes one pass and preserves the first map's order, whereas each lookup would scan the whole map.
    """
    zipped = map_zip_with(
        map_from_arrays(keys, keys), mapping, lambda key, _, value: value
    )
    return F.slice(map_values(zipped), lit(1), size(keys))
