"""Column expressions shared by the text operators. All of them run in the JVM."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    isnull,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. A plain alias may be inlined into a lambda and recomputed per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimizer cannot inline it into downstream filters."""
    return explode(array(value))


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def row_fingerprint(*extra_cols: str) -> Column:
    """Return a 16-byte hash of a row's text and ``extra_cols``."""
    prefix = (
        to_json(struct(*extra_cols, isnull("text").alias("no_text")))
        if extra_cols
        else lit("")
    )
    return substring(unhex(sha2(concat(prefix, text_or_empty()), 256)), 1, 16)


def span(start: Column, end: Column, **fields: Column) -> Column:
    return struct(
        start.alias("start"),
        end.alias("end"),
        *(value.alias(name) for name, value in fields.items())
    )


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive prefix scan in log n passes. Appending to an accumulator would copy the array n times."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(x, acc[i - stride])).otherwise(x),
        )

    def scan(items: Column) -> Column:
        passes = sequence(lit(0), F.length(F.bin(size(items))) - 1)
        return aggregate(
            transform(passes, lambda n: F.pow(2, n).cast("int")), items, scan_step
        )

    return let(values, scan)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent (start, end) spans into a sorted array of disjoint spans."""

    def merge_sorted(sorted_spans: Column, max_ends: Column) -> Column:
        last_index = size(sorted_spans) - 1
        first_spans = F.filter(
            sorted_spans, lambda s, i: (i == 0) | (s["start"] > get(max_ends, i - 1))
        )
        merged_ends = F.filter(
            max_ends,
            lambda end, i: (i == last_index)
            | (get(sorted_spans, i + 1)["start"] > end),
        )
        return zip_with(
            first_spans, merged_ends, lambda first, end: span(first["start"], end)
        )

    return let(
        sort_array(spans),
        lambda s: let(
            prefix_scan(s["end"], greatest), lambda ends: merge_sorted(s, ends)
        ),
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the n + 1 gaps before, between and after n sorted, disjoint ``spans``."""
    return zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], length),
        lambda a, b: span(a, b),
    )
