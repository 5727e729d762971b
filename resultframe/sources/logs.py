"""Parse JSON Lines logs into typed records, rejected lines and flattened fields of any schema."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    from_json,
    inline,
    left,
    length,
    lit,
    make_valid_utf8,
    map_from_entries,
    map_keys,
    map_values,
    min_by,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_replace,
    right,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from resultframe.functions import strict_json
from resultframe.functions.per_value import map_text_lists, map_texts
from resultframe.functions.text import matches_fully, strip_whitespace
from resultframe.operators.joins import broadcast_if_small
from resultframe.operators.positions import with_line_position
from resultframe.schemas import RECORD, RECORD_FIELDS
from resultframe.sources import blocks, items

LINE_KEY = ("log_id", "line_no")

_MAX_CANONICAL_LINE_LENGTH = 1_000_000


@dataclass(frozen=True)
class LogFolder:
    """The lines and unusable files of a log folder.

    ``lines`` has ``log_id`` (the path), ``line_no`` (1-based) and ``line``.

    ``unusable_files`` has the ``log_id``, the state DAMAGED and the ``error`` of each file that could not be opened,
    could not be fully decompressed or is not valid UTF-8. Any readable content of such a file is still in ``lines``.
    """

    lines: DataFrame
    unusable_files: DataFrame


def _canonical_line_pattern() -> str:
    """Build a regex for lines as the scraper writes them: standard keys in standard order, with only strings and nulls."""
    string_or_null = r'(?:"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt])*+"|null)'
    member = rf'"[a-z]{{1,20}}+": ?{string_or_null}'
    flat_object = rf"\{{{member}(?:, ?{member})*+\}}"
    marks = rf"\[(?:{flat_object}(?:, ?{flat_object})*+)?\]"
    return rf'\{{"student": ?{flat_object}, ?"marks": ?{marks}, ?"result": ?{string_or_null}(?:, ?"status": ?{string_or_null})?\}}'


def is_canonical_line(line: Column | str) -> Column:
    """Return whether Spark's built-in JSON parser is guaranteed to parse the line exactly."""
    return (octet_length(line) <= _MAX_CANONICAL_LINE_LENGTH) & matches_fully(
        line, _canonical_line_pattern()
    )


def read_log_folder(spark: SparkSession, folder: str) -> LogFolder:
    """Read all files under ``folder``, regardless of name or compression. Lines end with LF, CRLF or CR."""
    blocks_df = blocks.read_folder(spark, folder)
    batches = _build_line_batches(blocks_df).withColumnRenamed("file_id", "log_id")
    errors = (
        batches.filter("damage IS NOT NULL")
        .groupBy("log_id")
        .agg(F.min("damage").alias("error"))
    )
    return LogFolder(
        _explode_line_batches(batches, "log_id").filter("line IS NOT NULL"),
        select_damaged_files(errors),
    )


def blocks_to_lines(blocks_df: DataFrame) -> DataFrame:
    """Convert stored blocks to rows of ``file_id``, ``damage``, ``line_no`` and ``line`` (null if the row has no line)."""
    return _explode_line_batches(_build_line_batches(blocks_df), "file_id", "damage")


def select_damaged_files(files: DataFrame) -> DataFrame:
    return files.filter("error IS NOT NULL").select(
        "log_id", lit("DAMAGED").alias("load_state"), "error"
    )


def _build_line_batches(blocks_df: DataFrame) -> DataFrame:
    whole_files, file_parts = blocks.whole_and_parts(blocks_df)
    text = col("text")
    trailing_newline_len = when(~col("is_last"), 0).when(text.endswith("\r\n"), 2)
    trailing_newline_len = trailing_newline_len.otherwise(
        (text.endswith("\n") | text.endswith("\r")).cast("int")
    )
    lines = items.split_lines(left(text, length(text) - trailing_newline_len))
    batches = items.single_batches(whole_files, when(text != "", lines))
    return (
        batches
        if file_parts is None
        else batches.unionByName(items.joined_batches(file_parts, lines))
    )


def _explode_line_batches(batches: DataFrame, *keep_cols: str) -> DataFrame:
    exploded = batches.select(
        *keep_cols, "first_item", posexplode_outer("items").alias("index", "line")
    )
    return exploded.select(
        *keep_cols, (col("first_item") + col("index") + 1).alias("line_no"), "line"
    )


def number_lines(text_df: DataFrame) -> DataFrame:
    """Number the lines of an LF-delimited text file scan consecutively across all files, in path order.

    Spark strips the byte-order mark (BOM) from the start of a file. It is restored when the file size shows that it
    was present, so that a line is parsed the same way regardless of its position.
    """
    numbered = with_line_position(
        text_df.select("_metadata.file_name", "_metadata.file_size", "value"),
        "line_pos",
    )
    unread_bytes = F.max("file_size") - F.sum(octet_length("value") + 1)
    files = numbered.groupBy("file_name").agg(
        F.min("line_pos").alias("line_pos"), unread_bytes.alias("unread")
    )
    # The BOM is three bytes long, and the trailing line feed may be missing.
    bom_lines = files.filter(col("unread").isin(2, 3)).select(
        "line_pos", lit(True).alias("had_mark")
    )
    with_bom_flag = numbered.join(
        broadcast_if_small(bom_lines) or bom_lines, "line_pos", "left"
    )
    line = make_valid_utf8(concat_ws("", when(col("had_mark"), "\ufeff"), "value"))
    return with_bom_flag.select(
        (col("line_pos") + 1).alias("line_no"), line.alias("line")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line``, adding its ``kind`` (RECORD, BLANK, NOT_OBJECT or MALFORMED) and its content.

    A record line is exactly one JSON object, nested to any depth. It gets the record columns, ``extras`` (its flattened
    fields with upper-case names) and ``json`` (its text). Canonical lines are parsed in the JVM; only the rest fall
    back to Python.
    """
    line, canonical = col("line"), col("_tidy")
    fallback = map_texts(
        strict_json.read_line, strict_json.LINE_TYPE, when(canonical.isNull(), line)
    )
    parsed = lines.withColumn("_tidy", _parse_canonical_record(line)).withColumn(
        "_other", fallback
    )
    return parsed.select(
        *lines.columns, *_parsed_content_columns(line, canonical, col("_other"))
    )


def parse_batches(batches: DataFrame) -> DataFrame:
    """Like ``parse_lines``, but for ``items`` arrays. Adds the ``parsed`` array, including each ``index`` and ``line``."""

    def build_parsed_struct(line: Column, index: Column) -> Column:
        content_cols = _parsed_content_columns(
            line, col("_tidy")[index], col("_other")[index]
        )
        return struct(index.alias("index"), line.alias("line"), *content_cols)

    non_canonical_lines = zip_with(
        "items", "_tidy", lambda line, canonical: when(canonical.isNull(), line)
    )
    fallback = map_text_lists(
        strict_json.read_line, strict_json.LINE_TYPE, non_canonical_lines
    )
    parsed = batches.withColumn(
        "_tidy", transform("items", _parse_canonical_record)
    ).withColumn("_other", fallback)
    return parsed.select(
        *batches.columns, transform("items", build_parsed_struct).alias("parsed")
    )


def _parse_canonical_record(line: Column) -> Column:
    return when(is_canonical_line(line), from_json(line, RECORD))


def _parsed_content_columns(
    line: Column, canonical: Column, fallback: Column
) -> list[Column]:
    """Return a line's content columns from whichever parser handled it, Spark's or the Python fallback."""
    kind = when(canonical.isNotNull(), "RECORD").otherwise(
        coalesce(fallback["kind"], lit("BLANK"))
    )
    # In valid JSON a raw line break can only appear between tokens, so it is safe to replace with a space.
    single_line_json = regexp_replace(strip_whitespace(line), r"[\r\n]", " ")
    return [
        kind.alias("kind"),
        *(
            coalesce(canonical[field], fallback[field]).alias(field)
            for field in RECORD_FIELDS
        ),
        fallback["extras"].alias("extras"),
        when(canonical.isNotNull(), line)
        .when(kind == "RECORD", single_line_json)
        .alias("json"),
    ]


def is_rejected(kind: Column | None = None) -> Column:
    return (col("kind") if kind is None else kind).isin("NOT_OBJECT", "MALFORMED")


def filter_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Keep only the records from the output of ``parse_lines``."""
    return parsed.filter(col("kind") == "RECORD").drop("kind", "line")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that are neither records nor blank, with the rejection ``reason``."""
    return parsed.filter(is_rejected()).select(
        *LINE_KEY, col("kind").alias("reason"), "line"
    )


def nullify_accepted_text(parsed: DataFrame) -> DataFrame:
    """Set ``line`` to null unless it was rejected, so that staging does not store each record's text twice."""
    return parsed.withColumn("line", when(is_rejected(), col("line")))


def flatten_student_columns(records: DataFrame, *key_cols: str) -> DataFrame:
    """Flatten the ``student`` struct into top-level columns."""
    return records.select(*key_cols, "student.*", "marks", "result", "status")


def flatten_lines(lines: DataFrame) -> DataFrame:
    """Return one row per record and field, including unknown fields.

    Top-level objects are flattened one level as ``parent.child`` and top-level arrays are omitted. Every record
    gets a ``hallticket`` field from its student.
    """
    return _with_fields(lines, "line").select(*LINE_KEY, inline("fields"))


def with_unknown_fields(parsed: DataFrame, known_fields: Sequence[str]) -> DataFrame:
    """Add to the output of ``parse_lines`` a map of the flattened fields not in ``known_fields``, in source order."""
    unknown_fields = F.filter("fields", lambda x: ~x["field"].isin(*known_fields))
    entries = transform(unknown_fields, lambda x: struct(x["field"], x["field_value"]))
    return (
        _with_fields(parsed, "json")
        .withColumn("leftovers", map_from_entries(entries))
        .drop("fields")
    )


def _with_fields(lines: DataFrame, json_col: str) -> DataFrame:
    """Add the ``fields`` array. Canonical lines are flattened in the JVM, unless ``student`` has duplicate keys."""

    def build_field(name: Column, value: Column) -> Column:
        json_type = when(value.isNull(), "null").otherwise("string")
        return struct(
            name.alias("field"),
            json_type.alias("json_type"),
            value.alias("field_value"),
        )

    line, canonical = col(json_col), col("_tidy")
    parsed_json = from_json(
        line, "student map<string,string>, result string, status string"
    )
    student_keys = map_keys(canonical["student"])
    use_fast_path = canonical.isNotNull() & (
        size(array_distinct(student_keys)) == size(student_keys)
    )
    student_fields = zip_with(
        student_keys,
        map_values(canonical["student"]),
        lambda k, v: build_field(concat(lit("student."), k), v),
    )
    has_status = canonical["status"].isNotNull() | right(line, lit(16)).rlike(
        r'"status": ?null\}\z'
    )
    result, status = (
        build_field(lit(name), canonical[name]) for name in ("result", "status")
    )
    top_level_fields = array(
        result,
        when(has_status, status),
        build_field(lit("hallticket"), canonical["student"]["hallticket"]),
    )

    parsed = lines.withColumn("_tidy", when(is_canonical_line(line), parsed_json))
    fallback = map_texts(
        strict_json.flat_fields, strict_json.FIELDS_TYPE, when(~use_fast_path, line)
    )
    fields = when(
        use_fast_path, concat(student_fields, array_compact(top_level_fields))
    ).otherwise(col("_other"))
    return parsed.withColumn("_other", fallback).select(
        *lines.columns, fields.alias("fields")
    )


def profile_fields(fields: DataFrame) -> DataFrame:
    """Profile each field from ``flatten_lines``: its JSON types, counts and first occurrence."""
    per_log = fields.groupBy("field", "log_id").agg(
        count("*").alias("n_records"),
        count_if(col("json_type") == "null").alias("n_null"),
        F.min("line_no").alias("line_no"),
        *(
            bool_or(col("json_type") == name).alias(f"has_{name}")
            for name in strict_json.JSON_TYPES
        ),
    )
    types_seen = array(
        *(when(bool_or(f"has_{name}"), name) for name in strict_json.JSON_TYPES)
    )
    return per_log.groupBy("field").agg(
        F.sum("n_records").alias("n_records"),
        F.sum("n_null").alias("n_null"),
        count("*").alias("n_logs"),
        array_compact(types_seen).alias("json_types"),
        F.min("log_id").alias("first_log_id"),
        min_by("line_no", "log_id").alias("first_line_no"),
    )


def salvage_records(corrupt_df: DataFrame) -> DataFrame:
    """Replace each corrupt ``text`` with the complete records it contains, numbered by ``found_pos``."""
    key_cols = [name for name in corrupt_df.columns if name != "text"]
    extracted = corrupt_df.select(
        *key_cols,
        map_texts(strict_json.whole_records, "array<string>", "text").alias("found"),
    )
    exploded = extracted.select(
        *key_cols, posexplode("found").alias("found_pos", "line")
    )
    return filter_accepted_lines(
        parse_lines(exploded.withColumn("found_pos", col("found_pos").cast("long")))
    )
