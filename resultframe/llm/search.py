"""Exact top-k inner product search with term-at-a-time scoring.

Queries are broadcast in fixed-size blocks, so candidates are never shuffled. Each task builds an inverted index over
one shard of its rows at a time, and accumulates the weighted postings of each query's terms into a dense score array.
A partial sort of that array selects the shard's top k, and only those results are shuffled for the final merge.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, row_number, size

from resultframe.llm.batches import Batches, lengths_to_offsets, find_run_bounds
from resultframe.llm.rows import saved
from resultframe.operators.positions import with_offset

SHARD_COMPONENTS = 2**20
BLOCK_COMPONENTS = 2**22
_MAX_SCORE = 2**63 - 1
_RESULT_SCHEMA = "query_id long, key long, vec_id long, score long, beyond binary"


def top_k_inner_product(
    queries: DataFrame, candidates: DataFrame, k: int = 10, scale: int = 1024
) -> DataFrame:
    """Return up to ``k`` top candidates per query as query_id, 1-based rank, vec_id and score.

    Both inputs need vec_id and embedding; other columns are ignored. Each component x is quantized to floor(scale * x),
    and shorter vectors are treated as zero-padded. Ranking uses exact scores; only the reported score is clamped to
    the 64-bit range. Ties are broken by the smaller vec_id. Candidates with the query's own vec_id are excluded.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Duplicate candidates are listed
    once per row. Identical queries are deduplicated, while different vectors sharing an id are searched separately.
    The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # A query's key is its cumulative component offset, so each block is a contiguous key range.
    keyed_queries = saved(
        with_offset(
            saved(_filter_valid_vectors(queries).distinct()),
            "key",
            ["vec_id"],
            size("embedding") + 2,
        )
    )
    last_key = keyed_queries.agg(F.max("key")).first()[0] or 0
    valid_candidates = _filter_valid_vectors(candidates)

    def search_block(first_key: int) -> DataFrame:
        in_block = col("key").between(first_key, first_key + BLOCK_COMPONENTS - 1)
        block = queries.sparkSession.sparkContext.broadcast(
            keyed_queries.filter(in_block).toArrow().combine_chunks()
        )
        shard_results = valid_candidates.mapInArrow(
            partial(_search_shards, block, SHARD_COMPONENTS, k, scale), _RESULT_SCHEMA
        )
        by_score_desc = Window.partitionBy("key").orderBy(
            desc("score"), desc("beyond"), "vec_id"
        )
        ranked = shard_results.withColumn(
            "rank", row_number().over(by_score_desc)
        ).filter(col("rank") <= k)
        block_results = saved(ranked.select("query_id", "rank", "vec_id", "score"))
        block.destroy()
        return block_results

    return reduce(
        DataFrame.union, map(search_block, range(0, last_key + 1, BLOCK_COMPONENTS))
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return F.abs(component) < math.inf

    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    return typed.filter(col("vec_id").isNotNull() & forall("embedding", is_finite))


def _search_shards(
    block: Broadcast, shard_size: int, k: int, scale: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(batches, shard_size):
        for queries in filter(len, block.value.to_batches()):
            yield _search_shard(queries, shard.sort_by("vec_id"), k, scale)


def _iter_shards(batches: Batches, n_components: int) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        end_offsets = np.cumsum(pc.list_value_length(batch["embedding"]).to_numpy() + 1)
        for start, end in pairwise(find_run_bounds(end_offsets // n_components)):
            yield batch[start:end]


def _search_shard(
    queries: pa.RecordBatch, shard: pa.RecordBatch, k: int, scale: int
) -> pa.RecordBatch:
    query_rows, query_terms, query_values = _nonzero_entries(
        queries["embedding"], scale
    )
    rows, terms, values = _nonzero_entries(shard["embedding"], scale)
    max_product = math.prod(
        float(np.abs(operand).max(initial=0)) * scale + 1
        for operand in (query_values, values)
    )
    dtype = (
        np.int64 if max_product * (int(terms.max(initial=0)) + 1) < 2**62 else object
    )
    query_weights = _quantize_weights(query_values, scale, dtype)
    weights = _quantize_weights(values, scale, dtype)

    term_order = np.argsort(terms, kind="stable")
    term_groups = (
        term_order[start:end]
        for start, end in pairwise(find_run_bounds(terms[term_order]))
    )
    postings = {
        terms[entries[0]]: (rows[entries], weights[entries]) for entries in term_groups
    }

    candidate_ids = shard["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    query_bounds = np.searchsorted(query_rows, np.arange(queries.num_rows + 1))
    top_rows, top_scores = [], []
    for query_id, (start, end) in zip(query_ids, pairwise(query_bounds)):
        scores = np.zeros(shard.num_rows, dtype)
        for term, weight in zip(query_terms[start:end], query_weights[start:end]):
            if term in postings:
                np.add.at(scores, postings[term][0], weight * postings[term][1])
        eligible_rows = np.flatnonzero(candidate_ids != query_id)
        top_rows.append(eligible_rows[_select(scores[eligible_rows], k)])
        top_scores.append(scores[top_rows[-1]])

    query_indices = np.repeat(np.arange(queries.num_rows), list(map(len, top_rows)))
    result_columns = {
        "vec_id": candidate_ids[np.concatenate(top_rows)],
        **_encode_sortable_scores(np.concatenate(top_scores), scale),
    }
    return pa.record_batch(
        {
            "query_id": query_ids[query_indices],
            "key": queries["key"].to_numpy()[query_indices],
            **result_columns,
        }
    )


def _encode_sortable_scores(scores: np.ndarray, scale: int) -> dict[str, pa.Array]:
    """Clamp scores to 64 bits, and encode the exact value of saturated scores as order-preserving bytes."""
    clamped = scores.clip(-_MAX_SCORE - 1, _MAX_SCORE).astype(np.int64)
    if scores.dtype != object:
        return {"score": clamped, "beyond": pa.nulls(len(scores), pa.binary())}
    # Wide enough to hold the sum of 2**32 products of the largest doubles.
    n_bytes = (2 * (1024 + scale.bit_length()) + 32) // 8 + 2
    bias = 256**n_bytes // 2
    encoded = [
        (bias + score).to_bytes(n_bytes) if abs(score) >= _MAX_SCORE else None
        for score in scores
    ]
    return {"score": clamped, "beyond": pa.array(encoded, pa.binary())}


def _nonzero_entries(
    vectors: pa.Array, scale: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, term and value of every component with a nonzero quantized weight."""
    values = vectors.flatten().to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    nonzero = np.flatnonzero(np.floor(values.clip(-1, 1) * scale))
    return (
        rows[nonzero],
        nonzero - lengths_to_offsets(lengths)[rows[nonzero]],
        values[nonzero],
    )


def _quantize_weights(values: np.ndarray, scale: int, dtype: type) -> np.ndarray:
    """Quantize values to integer weights, using arbitrary-precision Python ints where 64-bit sums could overflow."""
    if dtype is object:
        return np.array(
            [
                int(x) * scale if x.is_integer() else math.floor(x * scale)
                for x in values
            ],
            object,
        )
    return np.floor(values * scale).astype(np.int64)


def _select(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores in linear time, breaking ties by the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    above_threshold = np.flatnonzero(scores > threshold)
    return np.concatenate(
        [
            above_threshold,
            np.flatnonzero(scores == threshold)[: k - len(above_threshold)],
        ]
    )
