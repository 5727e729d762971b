"""Queries that run each operator on its full table with production settings, reducing large outputs to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    get,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from resultframe.llm import quality
from resultframe.llm.chat import rotate_perspectives
from resultframe.llm.collocations import top_collocations
from resultframe.llm.license_scan import scan_licenses
from resultframe.llm.mixing import Mixture
from resultframe.llm.near_duplicates import NearDuplicates
from resultframe.llm.packing import Packing
from resultframe.llm.repeats import find_repeats
from resultframe.llm.search import top_k_inner_product
from resultframe.llm.secret_scan import scan_secrets
from resultframe.llm.tables import read_corpus
from resultframe.llm.token_counts import count_tokens
from resultframe.llm.token_store import TokenStore
from resultframe.storage.scratch import resolve_output_dir


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of pattern matches, and all spans as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def count_by_kind(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    pattern_kinds = ("assign", "access", "hex")
    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *map(count_by_kind, pattern_kinds),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_by_kind("entropy"),
    )


def token_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all documents to a random-access token store, then read back a summary of each."""
    store = TokenStore(spark, resolve_output_dir(spark, out)).write(
        read_corpus(spark, data_dir)
    )
    return store.documents(with_ids=False)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match, Dice coefficient and passage (or nulls), and all matched names."""
    best_match = get("licenses", 0)
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(best_match[name].alias(name) for name in ("license", "dice", "passage")),
        array_join(sort_array(col("licenses.license")), ",").alias("licenses"),
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask, and results under the base and standard policies."""
    evaluated = quality.apply_policy(
        quality.build_quality_ledger(read_corpus(spark, data_dir))
    )
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.BASE_POLICY.accepts()).alias("base_failed"),
        *("kept", "policy_version", "failures", "n_lines", "n_letters", "n_capitals"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation from every participant's perspective, with the spans to train on."""
    return rotate_perspectives(read_corpus(spark, data_dir, "conversations"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 400 bytes and return each document's removal stats, spans and remaining text."""
    return find_repeats(read_corpus(spark, data_dir), min_bytes=400).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        (size("spans") > 0).alias("has_repeats"),
        "spans",
        "text",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for each vector whose id is a multiple of 100."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return top_k_inner_product(
        vectors.filter("vec_id % 100 = 0"), vectors, k=10, scale=1024
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the placement of each document chunk."""
    return Packing(read_corpus(spark, data_dir), capacity=2048).placements()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a similarity threshold of 0.8."""
    return NearDuplicates(
        read_corpus(spark, data_dir), shingle_words=4, similarity=0.8
    ).groups()


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document, with source weights 1, 2, 3, 1, ... and at most three repeats."""
    return Mixture(
        read_corpus(spark, data_dir), weights=(1, 2, 3), max_repeats=3
    ).decisions()


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1024-token context window."""
    return count_tokens(read_corpus(spark, data_dir), limit=1024)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations per language, each with two to five words and at least 100 occurrences."""
    return top_collocations(
        read_corpus(spark, data_dir), per_language=2000, min_count=100, max_words=5
    )
