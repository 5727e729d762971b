"""License detection using the Dice coefficient between the word bigrams of a passage and a template.

A document's passages are its full text plus each paragraph, line and sentence, so a notice is found regardless of how
much text surrounds it. Templates are embedded in the query plan, and the scan uses only built-in Spark functions with
no shuffle.

Null or empty text has no licenses. Each row is scanned in full and independently, regardless of its other columns,
and empty input returns no rows.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    bit_get,
    concat,
    from_json,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from resultframe.functions.literals import collection_literal
from resultframe.llm.expressions import evaluate_once, let, text_or_empty
from resultframe.llm.license_templates import TEMPLATES

# Paragraph, line and sentence delimiters. A paragraph ends at a line that is blank or has only comment markers.
_PASSAGE_BREAKS = (r"\n[ \t\r#*/;-]*\n", "\n", r"[.!?]\s")
_WORDING_TYPE = "array<struct<license:string,text:string>>"
_TEMPLATE_TYPE = "array<struct<license:string,bigrams:array<bigint>>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.85,
) -> DataFrame:
    """Add or replace the ``licenses`` column, an array of (n_shared, dice, license, passage) structs.

    ``templates`` are (license, text) pairs. A passage matches its most similar template if the Dice coefficient is at
    least ``min_dice``. Matches are deduplicated by license and sorted by shared bigram count, descending, so a short
    notice never ranks above a full license text. Ties go to the name that sorts last. If the entire document matches
    one license, only that license is returned, not any that it quotes.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    templates_json = json.dumps(
        [{"license": name, "text": text} for name, text in templates]
    )
    templates_df = docs.sparkSession.tvf.inline(
        from_json(lit(templates_json), _WORDING_TYPE)
    )
    template_rows = templates_df.select(
        "license", word_bigrams(text_or_empty()).alias("bigrams")
    ).collect()
    template_array = from_json(
        lit(json.dumps([row.asDict() for row in template_rows])), _TEMPLATE_TYPE
    )
    might_contain = _build_bitmap_filter(
        {bigram for row in template_rows for bigram in row.bigrams}
    )

    def passes_size_filter(size: Column, other_size: Column) -> Column:
        """Check whether set sizes allow ``min_dice``, since the intersection is no larger than the smaller set."""
        return try_divide(2 * least(size, other_size), size + other_size) >= min_dice

    def find_best_match(
        passage: Column, size: Column, candidate_bigrams: Column
    ) -> Column:
        def score_template(template: Column) -> Column:
            def build_score(n_shared: Column) -> Column:
                dice = 2 * n_shared / (size + F.size(template["bigrams"]))
                return struct(
                    dice.alias("dice"),
                    n_shared.alias("n_shared"),
                    template["license"].alias("license"),
                )

            return let(
                F.size(array_intersect(candidate_bigrams, template["bigrams"])),
                build_score,
            )

        def build_match(best: Column) -> Column:
            fields = (
                best[name].alias(name) for name in ("n_shared", "dice", "license")
            )
            return struct(*fields, passage.alias("passage"))

        candidates = F.filter(
            template_array,
            lambda template: passes_size_filter(size, F.size(template["bigrams"])),
        )
        return when(
            passes_size_filter(size, F.size(candidate_bigrams)),
            let(array_max(transform(candidates, score_template)), build_match),
        )

    def match_passage(passage: Column) -> Column:
        def match_bigrams(bigrams: Column) -> Column:
            return let(
                F.filter(bigrams, might_contain),
                lambda hits: find_best_match(passage, F.size(bigrams), hits),
            )

        return let(word_bigrams(passage), match_bigrams)

    def best_per_license(ranked: Column) -> Column:
        names = ranked["license"]
        full_text_matches = F.filter(ranked, lambda m: m["passage"] == text_or_empty())
        deduplicated = transform(
            array_distinct(names), lambda name: ranked[array_position(names, name) - 1]
        )
        return when(F.size(full_text_matches) > 0, full_text_matches).otherwise(
            deduplicated
        )

    matches = F.filter(
        transform(_split_passages(text_or_empty()), match_passage),
        lambda m: m["dice"] >= min_dice,
    )
    return docs.withColumn(
        "licenses", evaluate_once(let(sort_array(matches, asc=False), best_per_license))
    )


def word_bigrams(text: Column) -> Column:
    """Return the distinct word bigram hashes, after normalizing case, punctuation and the spelling of "license"."""

    def hash_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return array_distinct(
            transform(next_words, lambda word, i: xxhash64(words[i], word))
        )

    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    return let(regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0), hash_bigrams)


def _build_bitmap_filter(hashes: set[int]) -> Callable[[Column], Column]:
    """Build a bitmap membership test for ``hashes`` (8 bits per entry): few false positives, no false negatives."""
    words = [0] * (len(hashes) // 4 + 1)
    for value in hashes:
        words[(value >> 5) % len(words)] |= 1 << (value & 31)
    bitmap = collection_literal(words, "array<bigint>")

    def might_contain(value: Column) -> Column:
        word = bitmap[pmod(shiftright(value, 5), lit(len(words))).cast("int")]
        return bit_get(word, value.bitwiseAND(31).cast("int")) == 1

    return might_contain


def _split_passages(text: Column) -> Column:
    return array_distinct(
        concat(array(text), *(split(text, pattern) for pattern in _PASSAGE_BREAKS))
    )
