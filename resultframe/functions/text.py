"""Column expressions for string values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    left,
    lit,
    ltrim,
    nullif,
    regexp_like,
    regexp_replace,
    trim,
    upper,
)

_WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)


def strip_whitespace(value: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return btrim(value, lit(_WHITE_SPACE))


def first_non_whitespace(value: Column | str) -> Column:
    """Return the first non-whitespace character, or '' if there is none."""
    return left(ltrim(value, lit(_WHITE_SPACE)), lit(1))


def null_to_empty(value: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(value, lit(""))


def is_filled(value: Column | str) -> Column:
    """Return whether the value is neither null nor empty. The result is never null."""
    return null_to_empty(value) != ""


def matches_fully(value: Column | str, pattern: str) -> Column:
    """Return whether the entire value, including any trailing newline, matches ``pattern``. False for null."""
    return coalesce(regexp_like(value, lit(rf"\A(?:{pattern})\z")), lit(False))


def normalise_text(value: Column | str) -> Column:
    """Uppercase, trim and collapse repeated spaces. Return null if the result is empty."""
    return nullif(regexp_replace(trim(upper(value)), " {2,}", " "), lit(""))
