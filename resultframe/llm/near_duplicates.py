"""Cluster near-duplicate documents using a multi-index Hamming join on their MinHash signatures.

1. Compute signatures without shuffling the texts. Documents with identical shingle sets collapse into one node.
2. Compare the signatures of nodes that share an index key. Every pair within the index's maximum distance shares a
   key, and the connected components of these candidate pairs form the candidate clusters.
3. Shuffle only the texts in candidate clusters, once, to verify candidate pairs against their full shingle sets.
4. Compute the connected components of the verified edges.

Buckets and candidate clusters of any size are processed in tiles and are never truncated. Large ones whose members
are similar but not connected are split by exact prefix filtering on their rarest shingles or signature values (see
``prefixes``).
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    monotonically_increasing_id,
    struct,
)

from resultframe.llm.batches import Batches, slice_batches_by_bytes
from resultframe.llm.expressions import row_fingerprint, text_or_empty
from resultframe.llm.minhash import SignatureIndex, compute_shingle_sets
from resultframe.llm.prefixes import find_candidate_edges
from resultframe.llm.rows import resample_rows, saved
from resultframe.llm.ties import rank_duplicate_keys
from resultframe.llm.tiles import find_component_roots, find_spanning_edges
from resultframe.operators.components import connected_components
from resultframe.operators.joins import lookup_join, with_auto_join_hint

BLOCK_NODES = 1_024
BLOCK_SHINGLES = 500_000
_SLICE_BYTES = 2**19
_SKETCH_SCHEMA = (
    "doc_id long, row_key binary, n_shingles long, set_key binary, signature binary"
)


class NearDuplicates:
    """Clusters of ``docs`` connected by the Jaccard ``similarity`` of their ``shingle_words``-word shingles.

    Pairs below the similarity threshold are never linked. With the default index, the false negative rate is four in a
    million at exactly 0.8 and one in a billion at 0.85; see ``SignatureIndex.miss_probability`` for other settings.

    Texts are not truncated. Null texts and texts with no words never match. Each row is a document, so duplicate rows
    are copies of each other, but rows that only share an id are not. Null ids sort last.
    Other columns may have any name, and empty input produces no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        similarity: float = 0.8,
        index: SignatureIndex | None = None,
    ):
        if shingle_words < 1 or not 0 < similarity <= 1:
            raise ValueError(
                "a shingle needs a word, and the similarity must be above 0 and at most 1"
            )
        index = index or SignatureIndex()
        self._docs = docs
        self._row_key = row_fingerprint("doc_id")
        texts = docs.select(
            col("doc_id").cast("long"),
            self._row_key.alias("row_key"),
            text_or_empty().alias("text"),
        )
        self._sketches = saved(
            texts.mapInArrow(
                partial(_compute_sketches, index, shingle_words), _SKETCH_SCHEMA
            )
        )

        nodes = _deduplicate_shingle_sets(self._sketches)
        candidates = _label_components(_find_signature_edges(nodes, index)).join(
            nodes, "node"
        )
        threshold = Fraction(similarity).limit_denominator(10**6)
        verify = partial(_find_verified_roots, index, shingle_words, threshold)
        regroup = partial(
            _regroup_members, partial(_explode_shingles, shingle_words), threshold
        )
        components = _label_components(
            find_spanning_edges(_join_texts(candidates, texts), verify, regroup)
        )
        self._keepers = _keepers(nodes, components)

    def groups(self) -> DataFrame:
        """Return one row per document: doc_id, n_shingles, component_id and kept.

        ``component_id`` is the smallest id in the cluster, and ``kept`` is true if the document has that id.
        """
        component_id = coalesce("keeper.doc_id", "doc_id")
        is_kept = component_id.eqNullSafe(col("doc_id"))
        return self._labelled().select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            is_kept.alias("kept"),
        )

    def representatives(self) -> DataFrame:
        """Deduplicate ``docs`` to exactly one row per cluster, keeping the row with the smallest id and all columns."""
        n_wanted = F.max((col("row_key") == col("keeper.row_key")).cast("long")).alias(
            "n_wanted"
        )
        quotas = (
            self._labelled()
            .filter("n_shingles > 0")
            .groupBy("row_key")
            .agg(count("*").alias("n_rows"), n_wanted)
        )
        return resample_rows(self._docs, self._row_key, quotas)

    def _labelled(self) -> DataFrame:
        return self._sketches.join(self._keepers, "set_key", "left")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one node with a unique id per distinct shingle set, with its lowest-id document as ``first``."""
    first_doc = F.min(
        struct(isnull("doc_id").alias("has_no_id"), "doc_id", "row_key")
    ).alias("first")
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("set_key", "n_shingles", "signature")
        .agg(first_doc)
    )
    return saved(distinct_sets.withColumn("node", monotonically_increasing_id()))


def _find_signature_edges(nodes: DataFrame, index: SignatureIndex) -> DataFrame:
    signatures = nodes.select("node", "signature")
    keys = signatures.mapInArrow(
        partial(_compute_index_keys, index), "key long, node long"
    )
    buckets = rank_duplicate_keys(keys, ["key"], ["node"]).selectExpr(
        "node", "rank AS group", "ties AS n_members"
    )
    members = buckets.join(signatures, "node").withColumn(
        "n_blocks", ceil(col("n_members") / BLOCK_NODES)
    )
    # Jaccard similarity of two signatures at the maximum Hamming distance, as sets of (position, value) pairs.
    similarity = Fraction(
        index.n_values - index.max_distance, index.n_values + index.max_distance
    )
    regroup = partial(
        _regroup_members, partial(_explode_signature_values, index), similarity
    )
    return find_spanning_edges(members, partial(_find_signature_roots, index), regroup)


def _label_components(edges: DataFrame) -> DataFrame:
    """Label each node in ``edges`` with the smallest node id in its connected component, as ``group``."""
    parents = connected_components(edges)
    return parents.union(
        parents.select("parent").distinct().selectExpr("parent AS node", "parent")
    ).toDF("node", "group")


def _join_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Join one representative text to each node in a candidate cluster."""
    members = _with_block_counts(
        candidates.selectExpr(
            "group", "node", "n_shingles AS size", "signature", "first.row_key"
        )
    )
    joined = texts.join(with_auto_join_hint(members), "row_key").drop(
        "doc_id", "row_key"
    )
    return saved(joined.dropDuplicates(["node"]))


def _with_block_counts(members: DataFrame) -> DataFrame:
    """Replace each member's ``size`` with its group's n_members and the n_blocks needed to keep tiles small."""
    n_blocks = ceil(greatest(count("*") / BLOCK_NODES, F.sum("size") / BLOCK_SHINGLES))
    group_sizes = members.groupBy("group").agg(
        count("*").alias("n_members"), n_blocks.alias("n_blocks")
    )
    group_sizes = group_sizes.withColumn(
        "n_blocks", least("n_blocks", ceil(col("n_members") / 2))
    )
    return saved(lookup_join(members.drop("size"), group_sizes, ["group"], ["node"]))


def _regroup_members(
    list_elements: Callable, similarity: Fraction, crowd: DataFrame
) -> DataFrame:
    elements = saved(
        crowd.mapInArrow(list_elements, "node long, size long, element long")
    )
    groups = _label_components(find_candidate_edges(elements, similarity)).join(
        elements.select("node", "size").distinct(), "node"
    )
    return saved(crowd.join(with_auto_join_hint(_with_block_counts(groups)), "node"))


def _keepers(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each shingle set to its component's representative, the document with the smallest id."""
    labelled = nodes.join(components, "node", "left").withColumn(
        "group", coalesce("group", "node")
    )
    representatives = saved(
        components.join(nodes, "node")
        .groupBy("group")
        .agg(F.min("first").alias("keeper"))
    )
    joined = labelled.join(with_auto_join_hint(representatives), "group", "left")
    return joined.select("set_key", coalesce("keeper", "first").alias("keeper"))


def _compute_sketches(
    index: SignatureIndex, shingle_words: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches, _SLICE_BYTES):
        shingle_sets = compute_shingle_sets(batch["text"], shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "set_key": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "signature": pa.array(
                    map(np.ndarray.tobytes, index.sign(shingle_sets)), pa.binary()
                ),
            }
        )


def _compute_index_keys(
    index: SignatureIndex, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, 1_000):
            chunk = batch.slice(offset, 1_000)
            keys = index.keys(index.parse(chunk["signature"]))
            yield pa.record_batch(
                {
                    "key": keys.ravel(),
                    "node": np.repeat(chunk["node"].to_numpy(), keys.shape[1]),
                }
            )


def _explode_shingles(shingle_words: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches, _SLICE_BYTES):
        yield _build_element_batch(
            batch["node"], compute_shingle_sets(batch["text"], shingle_words)
        )


def _explode_signature_values(
    index: SignatureIndex, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield _build_element_batch(
            batch["node"],
            list(index.parse(batch["signature"]) + (np.arange(index.n_values) << 16)),
        )


def _build_element_batch(nodes: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
    sizes = np.array(list(map(len, sets)))
    elements = np.concatenate(sets).view(np.int64)
    return pa.record_batch(
        {
            "node": nodes.to_numpy().repeat(sizes),
            "size": sizes.repeat(sizes),
            "element": elements,
        }
    )


def _find_signature_roots(index: SignatureIndex, tile: pa.RecordBatch) -> np.ndarray:
    return find_component_roots(index.near(index.parse(tile["signature"])))


def _find_verified_roots(
    index: SignatureIndex,
    shingle_words: int,
    similarity: Fraction,
    tile: pa.RecordBatch,
) -> np.ndarray:
    """Return component roots, linking only the candidate pairs whose exact Jaccard similarity meets the threshold.

    Each shingle set is encoded as a bitmap over the shingles that occur in more than one of the tile's texts.
    """
    shingle_sets = [
        shingles
        for chunk in slice_batches_by_bytes([tile], _SLICE_BYTES)
        for shingles in compute_shingle_sets(chunk["text"], shingle_words)
    ]
    sizes = np.array(list(map(len, shingle_sets)))
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    bit_positions = np.cumsum(doc_freqs > 1)
    is_shared = (doc_freqs > 1)[shingle_ids]
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared]
    bits = bit_positions[shingle_ids[is_shared]]
    bitmaps = np.zeros((len(shingle_sets), bit_positions[-1] // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (rows, bits >> 6), np.uint64(1) << (bits & 63).astype(np.uint64)
    )

    def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        overlap = np.bitwise_count(bitmaps[candidates] & bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        return (
            overlap * similarity.denominator
            >= (sizes[candidates] + sizes[row] - overlap) * similarity.numerator
        )

    return find_component_roots(index.near(index.parse(tile["signature"])), is_similar)
