"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every stage except the last
preserves its input columns, including arbitrary extra ones; the last ignores extra columns. Empty input produces empty
output at every stage. See the operator docstrings for how null, empty and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from resultframe.llm.mixing import Mixture
from resultframe.llm.near_duplicates import NearDuplicates
from resultframe.llm.packing import Packing
from resultframe.llm.quality import filter_by_policy
from resultframe.llm.rows import saved
from resultframe.llm.secret_scan import redact_secrets
from resultframe.llm.tables import read_corpus
from resultframe.storage.scratch import resolve_output_dir
from resultframe.storage.table_set import TableSet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including those with null or empty text."""
    return filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Documents with no words are always kept."""
    return NearDuplicates(docs, shingle_words=5, similarity=0.8).representatives()


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets. No rows are dropped, and rows with no secrets or no text are unchanged."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to source weights 1, 2, 3, 1, ... by dropping documents or repeating them (same id) up to three times."""
    return Mixture(docs, weights=(1, 2, 3), max_repeats=3).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2048-token sequences. Return one row per sequence with its document ids."""
    return Packing(docs, capacity=2048).sequences()


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each intermediate result as Parquet.

    The final stage overwrites the ``sequences`` table at ``out``, which persists after the application exits.
    """
    docs, (*intermediate_stages, (_, final_stage)) = read_corpus(spark, sf_dir), STAGES
    for _, stage in intermediate_stages:
        docs = saved(stage(spark, docs, sf_dir))
    output = TableSet(spark, resolve_output_dir(spark, out))
    return output.publish(
        {"sequences": final_stage(spark, docs, sf_dir)}, compression="zstd"
    ).read("sequences")
