"""Generate candidate pairs of texts within edit distance 2, without an all-pairs comparison.

Each text is split into six segments. Two edits leave at least four segments intact, and these appear in the other
text at known small offsets. Each text is therefore indexed under every combination of four segments, and probes the
index with every way it could have been edited from a text of equal or shorter length. Texts become candidates only if
two thirds of their characters match, and the number of signatures per text is independent of its length.

This extends the segment filter of Li et al., "Pass-Join" (VLDB 2011), to match several intact segments at once.
"""

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from resultframe.operators.joins import lookup_join
from resultframe.session import task_count
from resultframe.storage.scratch import checkpointed

MAX_EDITS = 2
_NUM_SEGMENTS = 6
# A signature shared by more texts than this is split into tiles and joined across several tasks.
TEXTS_PER_TILE = 256


def generate_candidate_pairs(texts: DataFrame) -> DataFrame:
    """Return distinct candidate pairs ``id_a`` < ``id_b`` per group, from rows of ``id``, ``group`` and ``text``.

    The result includes every pair within ``MAX_EDITS`` edits and few false positives; the caller must verify the
    distance. Deduplicate texts within each group first, or all duplicates will be paired with each other.
    """
    n_tasks = task_count(texts.sparkSession)
    with_length = texts.repartition(n_tasks, "id").withColumn("size", length("text"))
    variants = with_length.select("*", inline(expr(_match_variants_sql())))
    signatures = (
        variants.withColumn("original", col("size") - col("growth"))
        .filter(col("original") >= 0)
        .select(
            expr(_signature_sql()).alias("signature"),
            "id",
            ((col("growth") == 0) & (col("first_growth") == 0)).alias("is_indexed"),
        )
    )
    is_shared = (F.min("id") != F.max("id")).alias("is_shared")
    buckets = signatures.groupBy("signature").agg(
        count_if("is_indexed").alias("n_indexed"), is_shared
    )
    candidate_buckets = checkpointed(
        buckets.filter("is_shared AND n_indexed > 0").drop("is_shared")
    )
    shared_signatures = checkpointed(
        lookup_join(signatures, candidate_buckets, ["signature"], ["id"])
    )

    n_tiles = ceil(col("n_indexed") / TEXTS_PER_TILE)
    index_df = shared_signatures.filter("is_indexed").select(
        "signature", pmod(xxhash64("id"), n_tiles).alias("tile"), "id"
    )
    all_tiles = explode(sequence(lit(0), n_tiles - 1))
    probe_df = shared_signatures.select(
        "signature", all_tiles.alias("tile"), col("id").alias("other")
    )
    join_keys = ["signature", "tile"]
    matches = (
        index_df.repartition(n_tasks, *join_keys)
        .hint("merge")
        .join(probe_df.repartition(n_tasks, *join_keys), join_keys)
    )
    pairs = matches.filter(col("id") != col("other"))
    return pairs.select(
        least("id", "other").alias("id_a"), greatest("id", "other").alias("id_b")
    ).distinct()


def _match_variants_sql() -> str:
    """Return SQL for an array of variants: two omitted segments, the first's length change, and the total change."""
    variants = set()
    for first, second in combinations(range(_NUM_SEGMENTS), 2):
        for first_delta, second_delta in product((-1, 0, 1), repeat=2):
            total_delta = first_delta + second_delta
            if total_delta >= 0:
                # Adjacent segments have no text between them to shift. They also cover two edits in one segment.
                variants.add(
                    (
                        first,
                        second,
                        0 if second == first + 1 else first_delta,
                        total_delta,
                    )
                )
    structs = ", ".join(f"struct{variant}" for variant in sorted(variants))
    return f"CAST(array({structs}) AS array<struct<first:int,second:int,first_growth:int,growth:int>>)"


def _signature_sql() -> str:
    """Return SQL that hashes the text before, between and after the two omitted segments."""

    def offset_sql(segment: str) -> str:
        return f"int(bigint(original) * ({segment}) div {_NUM_SEGMENTS})"

    before = f"left(text, {offset_sql('first')})"
    between = f"substr(text, {offset_sql('first + 1')} + first_growth + 1, {offset_sql('second')} - {offset_sql('first + 1')})"
    after = f"right(text, original - {offset_sql('second + 1')})"
    return f"xxhash64(group, original, first, second, {before}, {between}, {after})"
