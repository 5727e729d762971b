"""Schemas and reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from resultframe.sources.tables import repartition_if_small, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table with its declared schema, repartitioning it if it is too small to give every core a split."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return repartition_if_small(df, df.columns[0])
