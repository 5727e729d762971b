"""Prefix filtering for set similarity joins: prune pairs by their rarest elements, with no false negatives.

Based on Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (WWW 2008). With elements
sorted by ascending frequency, the overlap of two sets is limited to the suffix from their first common element. Each
element therefore gives an upper bound on the size of a matching set, and template boilerplate shared by many pages
sorts too late to generate any candidates.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, desc, expr, row_number

from resultframe.llm.rows import saved
from resultframe.operators.joins import lookup_join


def find_candidate_edges(elements: DataFrame, similarity: Fraction) -> DataFrame:
    """Return edges from ``node`` to a smaller ``parent`` that connect all sets meeting the Jaccard ``similarity``.

    The edges may include false positives. ``elements`` must be materialized, with columns node, size (of the node's
    set) and element. Candidate pairs are never enumerated.
    """

    def join_shared_element_stats(df: DataFrame, *agg_exprs: str) -> DataFrame:
        element_stats = df.groupBy("element").agg(
            count("*").alias("n_holders"), *map(expr, agg_exprs)
        )
        return lookup_join(
            df, saved(element_stats.filter("n_holders > 1")), ["element"], ["node"]
        )

    numerator = similarity.numerator
    denominator = similarity.denominator
    frequency_window = Window.partitionBy("node").orderBy(desc("n_holders"), "element")
    ranked = join_shared_element_stats(elements).withColumn(
        "n_left", row_number().over(frequency_window).cast("long")
    )
    max_match_size = (
        f"n_left * {numerator + denominator} DIV {numerator} - size AS largest"
    )
    prefixes = ranked.filter(
        f"n_left * {denominator} >= size * {numerator}"
    ).selectExpr("node", "size", "element", max_match_size)

    with_size_bounds = join_shared_element_stats(
        saved(prefixes), "min(size) AS least_size", "max(largest) AS most_allowed"
    )
    candidates = saved(
        with_size_bounds.filter(
            "largest >= least_size AND size <= most_allowed"
        ).select("node", "element")
    )
    return (
        join_shared_element_stats(candidates, "min(node) AS parent")
        .filter("node != parent")
        .select("node", "parent")
    )
