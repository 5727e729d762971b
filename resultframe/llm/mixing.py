"""Mix sources to target weights by sampling whole documents, solving a subset sum for each source's budget.

Spark builds a histogram of exact document sizes per source. The budget is filled from that histogram: full epochs of
the source first, then most of the rest by proportional allocation, and the remainder by a bounded knapsack that picks
a document count for each size. Documents of equal size are ranked by a seeded hash and selected up to their quota.
Only a source's histogram has to fit in a single task; n words yield at most sqrt(2n) distinct sizes.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from resultframe.llm.expressions import WORD_PATTERN, row_fingerprint, text_or_empty
from resultframe.llm.rows import resample_rows, saved
from resultframe.operators.joins import with_auto_join_hint
from resultframe.operators.positions import with_position

# Amount of the budget reserved for the knapsack. Each value is tried only if the previous one gives no exact fit.
KNAPSACK_BUDGETS = (2**12, 2**16, 2**20, 2**24)


class Mixture:
    """A sampling plan that redistributes the total word count of ``docs`` across its sources by weight.

    ``weights`` are integers: either a mapping by source, where missing sources have weight 0, or a sequence that is
    cycled over the sources in code point order, nulls last. Each target is capped at ``max_repeats`` times its
    source's size, and the excess is redistributed to the other sources. ``size`` defaults to the text's word count.

    A null source is treated as a separate source. Documents of size 0, such as null texts, are never sampled.
    Duplicate rows and null ids are treated like any other document. Sampling depends only on the rows and the
    ``seed``. Other columns are preserved regardless of their names, and empty input produces no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Mapping[str | None, int] | Sequence[int] = (1, 2, 3),
        max_repeats: int = 3,
        seed: int = 0,
        size: Column | None = None,
    ):
        if (
            max_repeats < 1
            or min(
                weights.values() if isinstance(weights, Mapping) else weights,
                default=-1,
            )
            < 0
        ):
            raise ValueError(
                "max_repeats must be at least 1, and there must be weights, none of them negative"
            )
        size = (
            regexp_count(text_or_empty(), lit(WORD_PATTERN))
            if size is None
            else greatest(size, lit(0))
        )
        self._docs = docs
        self._row_key = row_fingerprint("doc_id", "source")
        # Wrap the source in a struct to make joins on it null-safe.
        projected = docs.select(
            "doc_id", struct("source"), size.cast("long"), self._row_key
        )
        doc_sizes = saved(projected.toDF("doc_id", "origin", "size", "row_key"))

        size_counts = saved(doc_sizes.groupBy("origin", "size").count())
        sources = size_counts.groupBy("origin").agg(
            F.sum(col("size") * col("count")).alias("source_size")
        )
        targets = saved(
            _with_word_targets(_with_weights(sources, weights), max_repeats)
        )
        counts_with_targets = size_counts.join(with_auto_join_hint(targets), "origin")
        schema = counts_with_targets.withColumn("quota", lit(0).cast("long")).schema
        quotas = saved(
            counts_with_targets.groupBy("origin").applyInArrow(
                lambda table: _compute_source_quotas(seed, table), schema
            )
        )

        hashed = doc_sizes.withColumn("draw", xxhash64(lit(seed), "row_key"))
        ranked = with_position(
            hashed, "place", ["draw", "row_key"], within=["origin", "size"]
        )
        repeats = expr("quota DIV count + int(place < quota % count)")
        self._decided = ranked.join(
            with_auto_join_hint(quotas), ["origin", "size"]
        ).withColumn("repeats", repeats)

    def decisions(self) -> DataFrame:
        """Return one row per document: doc_id, size, source_size, target, taken (words sampled), source and repeats."""
        sampled_words = (col("size") * col("repeats")).alias("taken")
        return self._decided.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "origin.source",
            "repeats",
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows of ``docs`` with all columns, each repeated as many times as it was sampled."""
        aggregations = F.count("*").alias("n_rows"), F.sum("repeats").alias("n_wanted")
        return resample_rows(
            self._docs,
            self._row_key,
            self._decided.groupBy("row_key").agg(*aggregations),
        )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, int] | Sequence[int]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("origin.source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0)))
    ranked = with_position(sources, "place", [asc_nulls_last("origin.source")])
    return ranked.withColumn("weight", lit(list(weights))[col("place") % len(weights)])


def _with_word_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    cap = col("source_size") * max_repeats
    weight = col("weight").cast("decimal(18, 0)")
    rate = Fraction(0)
    while True:
        is_capped = (
            weight * rate.numerator > cap.cast("decimal(19, 0)") * rate.denominator
        )
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        )
        total_words, capped_words, uncapped_weight = (
            value or 0 for value in sources.agg(*sums).first()
        )
        next_rate = (
            Fraction(total_words - capped_words, uncapped_weight)
            if uncapped_weight
            else rate
        )
        if next_rate == rate:
            share = (weight * rate.numerator).cast("double") / rate.denominator
            return sources.select(
                "origin", "source_size", least(share, cap).alias("target")
            )
        rate = next_rate


def _compute_source_quotas(seed: int, size_counts: pa.Table) -> pa.Table:
    """Add ``quota``, the number of documents to sample including repeats, to one source's size histogram."""
    size_counts = size_counts.sort_by("size")
    sizes = size_counts["size"].to_numpy()
    source_size = size_counts["source_size"][0].as_py()
    available = np.where(sizes > 0, size_counts["count"].to_numpy(), 0)
    n_epochs, budget = divmod(round(size_counts["target"][0].as_py()), source_size or 1)
    return size_counts.append_column(
        "quota",
        pa.array(n_epochs * available + fit_budget(sizes, available, budget, seed)),
    )


def fit_budget(
    sizes: np.ndarray, available: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many ``available`` documents of each size to select for the closest total found to ``budget``."""

    def budget_error(counts: np.ndarray) -> int:
        return abs(int(counts @ sizes) - budget)

    rng, candidates = np.random.default_rng(seed), []
    for knapsack_budget in KNAPSACK_BUDGETS:
        selected = _allocate_proportionally(
            sizes, available, budget - knapsack_budget, rng
        )
        selected += _solve_bounded_knapsack(
            sizes, available - selected, budget - int(selected @ sizes), rng
        )
        candidates.append(selected)
        if budget_error(selected) == 0 or knapsack_budget >= budget:
            break
    return min(candidates, key=budget_error)


def _allocate_proportionally(
    sizes: np.ndarray, available: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Select the same fraction of each size within ``budget``. Randomized rounding avoids dropping rare sizes."""
    if budget <= 0:
        return np.zeros_like(available)
    total = int(sizes @ available)
    selected, remainders = np.array(
        [divmod(int(count) * budget, total) for count in available]
    ).T
    remaining_budget = budget - int(selected @ sizes)
    draws = rng.random(len(sizes))
    priorities = remainders / (total - remainders) * (1 - draws) / draws
    for size_idx in np.argsort(-priorities, kind="stable"):
        if remainders[size_idx] and sizes[size_idx] <= remaining_budget:
            selected[size_idx] += 1
            remaining_budget -= sizes[size_idx]
    return selected


def _solve_bounded_knapsack(
    sizes: np.ndarray, available: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts per size whose total is closest to ``budget``, breaking ties toward the lower total.

    Uses binary splitting: each size is split into items of 1, 2, 4, ... documents, which can sum to any count.
    ``backpointers`` records the item that first reached each total, which is enough to reconstruct the solution.
    """
    limit = budget + min(budget, int(sizes.max(initial=0)))
    reachable = np.arange(limit + 1) == 0
    backpointers = np.zeros(limit + 1, np.int32)
    items = []
    for size_idx in rng.permutation(np.flatnonzero(available)):
        remaining = min(available[size_idx], limit // sizes[size_idx])
        count = 1
        while remaining and not reachable[budget]:
            count = min(count, remaining)
            weight = count * sizes[size_idx]
            new_totals = weight + np.flatnonzero(
                reachable[:-weight] & ~reachable[weight:]
            )
            reachable[new_totals], backpointers[new_totals] = True, len(items)
            items.append((size_idx, count))
            remaining, count = remaining - count, 2 * count

    totals = np.flatnonzero(reachable)
    selected = np.zeros_like(available)
    total = totals[np.abs(totals - budget).argmin()]
    while total:
        size_idx, count = items[backpointers[total]]
        selected[size_idx] += count
        total -= count * sizes[size_idx]
    return selected
