"""Quality filtering with a ledger: compute each text's metrics once, store a failure bit per rule, and filter later.

A policy is a versioned bitmask over the rules. Evaluating another policy or running a rule ablation reads only the
narrow ledger table, never the texts. Only built-in Spark functions are used, and only ablations require a shuffle.

A null text has no words and therefore fails ``too_few_words``. Every input row produces one ledger row, even if its
``doc_id`` is null or duplicated. Texts are not truncated, and other columns are ignored regardless of their names.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_and,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from resultframe.llm.expressions import (
    WORD_PATTERN,
    evaluate_once,
    let,
    text_or_empty,
    extract_words,
)
from resultframe.storage.table_set import TableSet

REPEAT_WINDOW = 8
SYMBOL_PATTERN = "[#*$%&|<>]"

# Failure condition for each rule. Position determines the bit, so append new rules to keep stored ledgers valid.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "mostly_capitals": "2 * n_capitals > n_letters",
    "few_letters": "2 * n_letters < word_chars",
    "short_lines": "n_words < 3 * n_lines",
    "too_many_words": "n_words > 100000",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """The rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := set(self.rules) - set(RULES):
            raise ValueError(f"unknown rules: {sorted(unknown)}")

    def violations(self) -> Column:
        """Return the ledger's ``failures`` bitmask restricted to this policy's rules."""
        return col("failures").bitwiseAND(
            sum(RULE_BITS[name] for name in set(self.rules))
        )

    def accepts(self) -> Column:
        return self.violations() == 0


BASE_POLICY = QualityPolicy("1", ("too_few_words", "repeated_words"))
STANDARD_POLICY = QualityPolicy(
    "2",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "mostly_capitals",
        "few_letters",
    ),
)
STRICT_POLICY = QualityPolicy(
    "3", (*STANDARD_POLICY.rules, "short_lines", "too_many_words")
)


def build_quality_ledger(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, quality metrics and ``failures`` bitmask. Empty input produces no rows."""
    return _build_ledger(docs, col("doc_id"))


def save_ledger(ledger: DataFrame, path: str) -> None:
    """Write a ledger along with the rule definitions that its bitmask encodes."""
    TableSet(ledger.sparkSession, path).publish(
        {"ledger": ledger}, notes={"rules": RULES}
    )


def load_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a ledger, recomputing ``failures`` from the stored metrics if the rules have changed since it was saved."""
    table_set = TableSet(spark, path)
    manifest = table_set.published()
    ledger = table_set.read("ledger", manifest)
    rules_unchanged = list(manifest["rules"].items()) == list(RULES.items())
    return (
        ledger if rules_unchanged else ledger.withColumn("failures", _failure_bitmask())
    )


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` used to compute it."""
    return ledger.withColumns(
        {"kept": policy.accepts(), "policy_version": lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``policy``, unchanged."""
    return (
        _build_ledger(docs, struct("*").alias("row"))
        .filter(policy.accepts())
        .select("row.*")
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """For each rule in ``policy``, count the documents that fail it and the documents and words kept without it.

    ``always_with`` is the bitmask of other rules that fail whenever this rule fails, making it redundant.
    The ledger is first aggregated to one row per distinct bitmask. An empty ledger produces zeros.
    """
    bitmask_counts = ledger.groupBy(policy.violations().alias("bits")).agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )

    def sum_where(column: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(column))), lit(0))

    def build_ablation_stats(rule: str) -> Column:
        fails_rule = col("bits").bitwiseAND(RULE_BITS[rule]) != 0
        other_failures = col("bits").bitwiseAND(~RULE_BITS[rule])
        return struct(
            lit(rule).alias("rule"),
            sum_where("n_docs", fails_rule).alias("n_failed"),
            sum_where("n_docs", fails_rule & (other_failures == 0)).alias(
                "n_failed_alone"
            ),
            sum_where("n_docs", other_failures == 0).alias("n_kept_without"),
            sum_where("n_words", other_failures == 0).alias("words_kept_without"),
            coalesce(bit_and(when(fails_rule, other_failures)), lit(0)).alias(
                "always_with"
            ),
        )

    return bitmask_counts.agg(
        array(*map(build_ablation_stats, policy.rules)).alias("rules")
    ).select(inline("rules"))


def _build_ledger(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    metrics = docs.select(
        passthrough_col,
        evaluate_once(_quality_metrics(text_or_empty())).alias("measured"),
    )
    return metrics.select(metrics.columns[0], "measured.*").withColumn(
        "failures", _failure_bitmask()
    )


def _failure_bitmask() -> Column:
    return sum(
        expr(condition).cast("long") * RULE_BITS[name]
        for name, condition in RULES.items()
    )


def _quality_metrics(text: Column) -> Column:
    def build_metrics(words: Column, chars: Column, lines: Column) -> Column:
        def count_chars_excluding(pattern: str) -> Column:
            return F.length(regexp_replace(chars, pattern, ""))

        counts = {
            "n_words": size(words),
            "word_chars": F.length(chars),
            "n_symbols": F.length(chars) - count_chars_excluding(f"{SYMBOL_PATTERN}+"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                _may_have_repeats(words), _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_letters": count_chars_excluding(r"[^\p{L}\p{M}]+"),
            "n_capitals": F.length(chars) - count_chars_excluding(r"\p{Lu}+"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def build_metrics_from_words(words: Column) -> Column:
        non_blank_lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        return let(
            array_join(words, ""),
            lambda chars: let(
                non_blank_lines, lambda lines: build_metrics(words, chars, lines)
            ),
        )

    return let(extract_words(text), build_metrics_from_words)


def _window_starts(words: Column) -> Column:
    return sequence(lit(0), size(words) - REPEAT_WINDOW)


def _may_have_repeats(words: Column) -> Column:
    """Check whether any two word n-grams share a hash. Most texts have none, and skip building and sorting n-grams."""
    hashes = transform(
        _window_starts(words),
        lambda i: xxhash64(*(words[i + k] for k in range(REPEAT_WINDOW))),
    )
    n_ngrams = size(words) - REPEAT_WINDOW + 1
    return when(n_ngrams > 1, size(array_distinct(hashes)) < n_ngrams).otherwise(False)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, found by sorting the n-grams and comparing adjacent entries."""

    def build_ngram(i: Column) -> Column:
        return struct(
            concat_ws(" ", *(words[i + k] for k in range(REPEAT_WINDOW))).alias("text"),
            i.alias("at"),
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["text"] == get(ngrams, i - 1)["text"]) | (
                ngram["text"] == get(ngrams, i + 1)["text"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(span_lengths, lit(0), lambda acc, length: acc + length)

    return let(
        let(
            sort_array(transform(_window_starts(words), build_ngram)),
            find_duplicate_starts,
        ),
        count_covered_words,
    )
