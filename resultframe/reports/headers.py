"""Derive a report's columns, column order, column names and row sort order from the data."""

import re
from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    floor,
    lit,
    lower,
    map_keys,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from resultframe.functions.records import is_lab
from resultframe.functions.tickets import parse_ticket_number
from resultframe.operators.joins import lookup_join
from resultframe.operators.positions import with_position
from resultframe.reports.marks import count_marks_by_code

COMPACT, DETAILED = "compact", "detailed"

# Fixed columns of each layout, placed before and after the subject columns.
COMPACT_LEADING_COLUMNS = ("hallticket", "student.name", "student.father")
COMPACT_TRAILING_COLUMNS = ("result",)
DETAILED_LEADING_COLUMNS = (
    *COMPACT_LEADING_COLUMNS,
    "student.gender",
    "student.course",
    "result",
    "status",
)
DETAILED_TRAILING_COLUMNS = ("student.hallticket",)
FIXED_COLUMNS = {
    COMPACT: (COMPACT_LEADING_COLUMNS, COMPACT_TRAILING_COLUMNS),
    DETAILED: (DETAILED_LEADING_COLUMNS, DETAILED_TRAILING_COLUMNS),
}
MEASURES = ("grade", "credits", "subject")


def extra_fields(records: DataFrame) -> Column:
    """Return the map of extra upper-case fields for records read from JSON, or a null map for other records."""
    return (
        col("extras")
        if "extras" in records.columns
        else lit(None).cast("map<string,string>")
    )


def build_report_headers(
    tickets: DataFrame, records: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build one header row per report from the output of ``marks.group_marks_by_ticket``.

    Without ``by``, all records form a single report. ``ranked`` lists the codes with their mark counts, most
    frequent first with ties broken by code. ``extras`` lists the records' upper-case fields that are not codes.
    ``is_numeric`` is true if all tickets are integers. A header has one entry per column, so it is no larger than
    any row of its report.
    """

    def collect_sorted(kind: str, value: Column) -> Column:
        return sort_array(collect_list(when(col("kind") == kind, value)))

    entry = struct(col("name").alias("code"), col("count").alias("n_marks")).alias(
        "entry"
    )
    grouped_counts = _count_codes_and_extras(tickets, records, by).groupBy(*by)
    headers = grouped_counts.agg(
        collect_sorted("code", struct(-col("count"), entry))["entry"].alias("ranked"),
        collect_sorted("extra", col("name")).alias("extras"),
        coalesce(bool_and("is_numeric"), lit(True)).alias("is_numeric"),
    )
    return headers.withColumn("extras", array_except("extras", "ranked.code"))


def get_unknown_field_names(records: DataFrame, order: Sequence[str]) -> list[str]:
    """Return the ``leftovers`` keys: measure-prefixed names alphabetically, then the rest by first occurrence."""
    fields = records.select(
        *order, posexplode(map_keys("leftovers")).alias("field_pos", "name")
    )
    first_occurrences = (
        fields.groupBy("name")
        .agg(F.min(struct(*order, "field_pos")).alias("place"))
        .collect()
    )
    names = [
        row["name"] for row in sorted(first_occurrences, key=lambda row: row["place"])
    ]
    prefixes = tuple(f"{measure}_" for measure in MEASURES)
    return sorted(
        names, key=lambda name: (0, name) if name.startswith(prefixes) else (1, "")
    )


def get_compact_positions(records: DataFrame, by: str) -> DataFrame:
    """Return one row per report and code with its ``band`` and ``code_pos``.

    Uses the same order as ``banded``, but scales to any number of codes.
    """
    code_counts = count_marks_by_code(records, by).select(
        by, "code", "n_marks", is_lab(col("code")).alias("is_lab")
    )
    ranked = with_position(
        code_counts, "rank", [desc("n_marks"), "code"], [by, "is_lab"]
    )
    band_sizes = ranked.groupBy(by).agg(
        *map(
            expr, ["count_if(NOT is_lab) DIV 2 AS n_common", "count_if(is_lab) n_labs"]
        )
    )
    return lookup_join(ranked, band_sizes, [by], ["code"]).selectExpr(
        by,
        "code",
        "n_marks",
        "CASE WHEN is_lab THEN 'lab' WHEN rank < n_common THEN 'common' ELSE 'uncommon' END AS band",
        "int(rank + CASE WHEN is_lab THEN n_common WHEN rank < n_common THEN 0 ELSE n_labs END) AS code_pos",
    )


def get_detailed_positions(records: DataFrame, by: str) -> DataFrame:
    """Return one row per report and detailed-layout column, with its ``column_pos`` and ``column_name``."""
    code_counts = count_marks_by_code(records, by).select(by, "code", "n_marks")
    ranked = with_position(code_counts, "rank", [desc("n_marks"), "code"], [by])
    codes_per_report = (
        records.select(by)
        .distinct()
        .join(ranked.groupBy(by).count(), by, "left")
        .fillna(0, ["count"])
    )

    def explode_column_names(
        df: DataFrame, offset: Column | int, names: Column
    ) -> DataFrame:
        exploded = df.select("*", posexplode(names).alias("step", "column_name"))
        return exploded.select(
            by, (offset + col("step")).cast("int").alias("column_pos"), "column_name"
        )

    def offset_after_codes(n_codes_col: str) -> Column:
        return len(DETAILED_LEADING_COLUMNS) + len(MEASURES) * col(n_codes_col)

    measure_columns = array(
        *(concat(lit(f"{measure}_"), "code") for measure in MEASURES)
    )
    return (
        explode_column_names(codes_per_report, 0, lit(list(DETAILED_LEADING_COLUMNS)))
        .union(
            explode_column_names(ranked, offset_after_codes("rank"), measure_columns)
        )
        .union(
            explode_column_names(
                codes_per_report,
                offset_after_codes("count"),
                lit(list(DETAILED_TRAILING_COLUMNS)),
            )
        )
    )


def banded(ranked: Column) -> Column:
    """Reorder ranked codes for the compact layout and label each with its ``band``: common, lab or uncommon.

    The most frequent half of the non-lab codes, rounded down, are common.
    """
    non_lab_codes = F.filter(ranked, lambda entry: ~is_lab(entry["code"]))
    n_common = floor(size(non_lab_codes) / 2).cast("int")
    bands = {
        "common": F.slice(non_lab_codes, lit(1), n_common),
        "lab": F.filter(ranked, lambda entry: is_lab(entry["code"])),
        "uncommon": F.slice(non_lab_codes, n_common + 1, size(non_lab_codes)),
    }

    def label_entries(band: str) -> Column:
        return transform(bands[band], lambda entry: entry.withField("band", lit(band)))

    return concat(*map(label_entries, bands))


def compact_header(codes: Column, extras: Column) -> Column:
    return concat(
        lit(list(COMPACT_LEADING_COLUMNS)),
        codes,
        lit(list(COMPACT_TRAILING_COLUMNS)),
        extras,
    )


def detailed_header(codes: Column) -> Column:
    return concat(
        lit(list(DETAILED_LEADING_COLUMNS)),
        measure_names(codes, MEASURES),
        lit(list(DETAILED_TRAILING_COLUMNS)),
    )


def measure_names(codes: Column, measures: Sequence[str]) -> Column:
    return flatten(
        transform(
            codes, lambda code: array(*(concat(lit(f"{m}_"), code) for m in measures))
        )
    )


def ticket_sort_keys(is_numeric: Column) -> list[Column]:
    """Return sort keys for ``hallticket``: its numeric value if all the report's tickets are numeric, then its text."""
    return [
        when(is_numeric, parse_ticket_number("hallticket")),
        col("hallticket").asc_nulls_last(),
    ]


def escape_column_names(
    names: Sequence[str], reserved: Sequence[str]
) -> dict[str, str]:
    """Map each name to a non-empty column name that is case-insensitively unique and not in ``reserved``.

    Collisions get the suffix ``~2``, ``~3`` and so on. Names are assigned in sorted order, so the mapping is
    stable when columns are reordered.
    """
    return _disambiguate_names({name: name for name in names}, reserved, "~")


def sanitize_column_names(table: DataFrame) -> DataFrame:
    """Rename the columns of a wide table to letters, digits and underscores, so that none needs quoting in SQL."""
    sanitized_names = {
        name: re.sub(r"\W|^(?=\d)", "_", name, flags=re.ASCII) for name in table.columns
    }
    return table.toDF(
        *map(_disambiguate_names(sanitized_names, (), "_").get, table.columns)
    )


def find_name_collisions(records: DataFrame) -> DataFrame:
    """Find codes that need escaping to be column names, with the reason in ``problem``: EMPTY, RESERVED or CASE."""
    lowercase_code = lower("code")
    problem = (
        when(col("code") == "", "EMPTY")
        .when(
            lowercase_code.isin(*COMPACT_LEADING_COLUMNS, *COMPACT_TRAILING_COLUMNS),
            "RESERVED",
        )
        .when(F.count("*").over(Window.partitionBy(lowercase_code)) > 1, "CASE")
    )
    checked_codes = count_marks_by_code(records).select(
        "code", problem.alias("problem"), "n_marks", "first_seq"
    )
    return checked_codes.filter(col("problem").isNotNull())


def _disambiguate_names(
    preferred_names: dict[str, str], reserved: Sequence[str], separator: str
) -> dict[str, str]:
    used_names = {"", *(name.lower() for name in reserved)}
    unique_names = {}
    for name in sorted(preferred_names):
        candidates = chain(
            [preferred_names[name]],
            (f"{preferred_names[name]}{separator}{suffix}" for suffix in count(2)),
        )
        unique_names[name] = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(unique_names[name].lower())
    return unique_names


def _count_codes_and_extras(
    tickets: DataFrame, records: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count codes and extra fields in one aggregation, and flag whether each code's tickets are all integers.

    Tickets without marks are grouped under a null ``kind``, so a single pass over ``tickets`` covers them all.
    """
    flagged_tickets = tickets.withColumn(
        "is_numeric", parse_ticket_number("hallticket").isNotNull()
    )
    codes = flagged_tickets.select(*by, "is_numeric", explode_outer("first_marks"))
    names = codes.select(
        *by, when(col("key").isNotNull(), "code"), "key", "value.n_marks", "is_numeric"
    )
    if "extras" in records.columns:
        extras = records.select(
            *by, lit("extra"), explode(map_keys("extras")), lit(1), lit(True)
        )
        names = names.union(extras)
    aggregations = F.sum("count").alias("count"), bool_and("is_numeric").alias(
        "is_numeric"
    )
    return (
        names.toDF(*by, "kind", "name", "count", "is_numeric")
        .groupBy(*by, "kind", "name")
        .agg(*aggregations)
    )
