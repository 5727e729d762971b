"""Detect and redact credentials using known patterns and sliding-window entropy.

Only row-level built-in Spark functions are used, so there is no shuffle and no key skew.
Null or empty text has no secrets and is returned unchanged. Each row is scanned in full, independently of other rows
and columns, and empty input returns no rows. Offsets are 0-based code point positions, and ends are exclusive.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    get,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from resultframe.functions.literals import collection_literal
from resultframe.llm.expressions import (
    evaluate_once,
    complement_spans,
    let,
    merge_spans,
    prefix_scan,
    span,
    text_or_empty,
)
from resultframe.llm.rows import unwrap_with_text

# Spans with the same start offset are sorted in this order.
SECRET_KINDS = ("assign", "access", "hex", "entropy")

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_KEY_PATTERN = "[0-9a-f]{24,}"

# False positives of the entropy check. Matches of the known patterns above are never suppressed.
ALLOW_LIST = (
    r"^[^0-9]*$",  # words, identifiers and paths
    r"^[^A-Za-z]*$",  # numbers and dates
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity hashes
    r"[a-z]{3}[-_/][a-z]{3,}[-_/][a-z]{3}",  # slugs
    r"(?i)example|placeholder|abcdefgh|01234567",  # placeholders and sequential characters
)

# Entropy is summed in fixed-point arithmetic so that rounding error does not accumulate over long candidates.
_FIXED_POINT_SCALE = 2**32
_DECIMALS = 6


@dataclass(frozen=True)
class CharacterClass:
    """A rule that flags a run of ``alphabet`` if any ``window`` in it reaches ``min_entropy`` bits per character."""

    alphabet: str
    window: int
    min_entropy: float


HEXADECIMAL = CharacterClass(string.hexdigits, 24, 3.0)
BASE32 = CharacterClass(string.ascii_uppercase + string.digits, 20, 3.6)
BASE64 = CharacterClass(string.ascii_letters + string.digits + "+/_-", 24, 4.1)
CHARACTER_CLASSES = (HEXADECIMAL, BASE32, BASE64)


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add or replace the ``secrets`` column, an array of (start, end, kind) sorted by start and kind."""
    return docs.withColumn(
        "secrets",
        evaluate_once(find_secret_spans(text_or_empty(), classes, allow_list)),
    )


def redact_secrets(
    docs: DataFrame,
    replacement: str = "[REDACTED]",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace each run of overlapping secrets with ``replacement``, keeping all rows and updating ``n_chars``."""
    text = col("row.text")

    def replace_spans(spans: Column, chars: Column) -> Column:
        def extract_segment(gap: Column) -> Column:
            return array_join(
                F.slice(chars, gap["start"] + 1, gap["end"] - gap["start"]), ""
            )

        return array_join(
            transform(complement_spans(spans, size(chars)), extract_segment),
            replacement,
        )

    def redact(spans: Column) -> Column:
        return when(
            size(spans) > 0,
            let(split(text, ""), lambda chars: replace_spans(spans, chars)),
        ).otherwise(text)

    secrets = find_secret_spans(coalesce(text, lit("")), classes, allow_list)
    return unwrap_with_text(
        docs.select(struct("*").alias("row")), let(merge_spans(secrets), redact)
    )


def find_secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the secret spans in a non-null text. Spans of different kinds may overlap."""

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        )

    spans = concat(
        _find_match_spans(text, ASSIGNMENT_PATTERN, "assign", has_long_value),
        _find_match_spans(text, ACCESS_KEY_PATTERN, "access"),
        _find_match_spans(text, HEX_KEY_PATTERN, "hex"),
        _find_high_entropy_spans(text, classes, allow_list),
    )
    kind_names = lit(list(SECRET_KINDS))
    return transform(
        sort_array(spans),
        lambda s: span(s["start"], s["end"], kind=kind_names[s["kind"]]),
    )


def max_window_entropy(
    candidate: Column, char_class: CharacterClass, enough: float = math.inf
) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all windows of ``candidate``.

    The candidate must be at least one window long. With counts c in a window of size n, the entropy is
    log2(n) - sum(c log2 c) / n. Sliding by one character changes two counts, so the sum is updated with two table
    lookups. The counts are bit-packed into a few integers, and the window is initially filled with the padding
    symbol 0. The scan stops early once the entropy exceeds ``enough``.
    """
    n = char_class.window
    entropy_terms = [
        round(count * math.log2(count or 1) * _FIXED_POINT_SCALE)
        for count in range(n + 1)
    ]
    term_deltas = lit([curr - prev for prev, curr in pairwise(entropy_terms)]).cast(
        "array<long>"
    )
    early_stop_sum = (math.log2(n) - enough - 10**-_DECIMALS) * n * _FIXED_POINT_SCALE

    field_positions = [
        divmod(symbol, 63 // n.bit_length())
        for symbol in range(len(char_class.alphabet) + 1)
    ]
    word_indices = collection_literal(
        [word for word, _ in field_positions], "array<int>"
    )
    field_units = collection_literal(
        [1 << field * n.bit_length() for _, field in field_positions], "array<long>"
    )

    def build_state(counts: Column, term_sum: Column, min_sum: Column) -> Column:
        return struct(
            counts.alias("counts"), term_sum.alias("mass"), min_sum.alias("least")
        )

    def get_count(counts: Column, symbol: Column) -> Column:
        field = call_function("div", counts[word_indices[symbol]], field_units[symbol])
        return field.bitwiseAND(2 ** n.bit_length() - 1).cast("int")

    def get_increment(symbol: Column, word: Column) -> Column:
        return when(word_indices[symbol] == word, field_units[symbol]).otherwise(0)

    def compute_max_entropy(symbols: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            counts = state["counts"]
            incoming = symbols[i]
            outgoing = coalesce(get(symbols, i - n), lit(0))
            delta = (
                term_deltas[get_count(counts, incoming)]
                - term_deltas[get_count(counts, outgoing) - 1]
            )
            term_sum = state["mass"] + when(incoming == outgoing, 0).otherwise(delta)
            next_counts = transform(
                counts,
                lambda packed, word: packed
                - get_increment(outgoing, word)
                + get_increment(incoming, word),
            )
            next_state = build_state(
                next_counts,
                term_sum,
                when(i >= n, least(state["least"], state["mass"])),
            )
            return when(state["least"] <= early_stop_sum, state).otherwise(next_state)

        initial_counts = collection_literal(
            [n, *[0] * field_positions[-1][0]], "array<long>"
        )
        initial_state = build_state(
            initial_counts, lit(entropy_terms[n]).cast("long"), lit(None).cast("long")
        )
        indices = sequence(lit(0), size(symbols) - 1)
        min_sum = aggregate(
            indices,
            initial_state,
            slide_window,
            lambda state: least(state["least"], state["mass"]),
        )
        return F.round(math.log2(n) - min_sum / (n * _FIXED_POINT_SCALE), _DECIMALS)

    return let(
        transform(
            split(candidate, ""), lambda char: instr(lit(char_class.alphabet), char)
        ),
        compute_max_entropy,
    )


def _find_high_entropy_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    if not classes:
        return array()

    def find_class_spans(char_class: CharacterClass) -> Column:
        def is_secret(candidate: Column) -> Column:
            is_allowed = candidate.rlike(
                "|".join(f"(?:{entry})" for entry in allow_list) or "(?!)"
            )
            max_entropy = max_window_entropy(
                candidate, char_class, enough=char_class.min_entropy
            )
            return when(is_allowed, False).otherwise(
                max_entropy >= char_class.min_entropy
            )

        return _find_match_spans(
            text,
            _build_run_pattern(char_class.alphabet, char_class.window),
            "entropy",
            is_secret,
        )

    def deduplicate(sorted_spans: Column) -> Column:
        return F.filter(
            sorted_spans, lambda s, i: ~s.eqNullSafe(get(sorted_spans, i - 1))
        )

    prefilter_pattern = _build_run_pattern(
        "".join(c.alphabet for c in classes), min(c.window for c in classes)
    )
    spans = let(sort_array(concat(*map(find_class_spans, classes))), deduplicate)
    return when(text.rlike(prefilter_pattern), spans).otherwise(array())


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    """Build a regex that matches runs of at least ``min_length`` characters from ``alphabet``."""
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{min_length},}}"


def _find_match_spans(
    text: Column,
    pattern: str,
    kind: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the spans of matches that pass ``predicate``. Offsets come from cumulative match and gap lengths."""

    def locate_matches(matches: Column) -> Column:
        def build_span(match: Column, end: Column) -> Column:
            start = end - length(match)
            kind_index = lit(SECRET_KINDS.index(kind))
            match_span = struct(
                start.alias("start"), kind_index.alias("kind"), end.alias("end")
            )
            return when(predicate(match), match_span) if predicate else match_span

        gaps = F.slice(split(text, pattern), 1, size(matches))
        end_offsets = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return F.filter(
            zip_with(matches, end_offsets, build_span), lambda s: s.isNotNull()
        )

    all_matches = regexp_extract_all(text, lit(pattern), 0)
    return let(
        all_matches,
        lambda matches: when(size(matches) > 0, locate_matches(matches)).otherwise(
            array()
        ),
    )
