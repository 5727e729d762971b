"""Helpers to materialize intermediate tables and apply results computed on narrow rows to full documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from resultframe.llm.expressions import evaluate_once
from resultframe.operators.joins import with_auto_join_hint
from resultframe.session import setting
from resultframe.storage.scratch import staged

COPIES_PER_CHUNK = 1_000


def saved(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the cluster's shared storage and clean up shuffle files that are no longer needed."""
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return staged(df, compression="zstd")


def resample_rows(df: DataFrame, row_key: Column, quotas: DataFrame) -> DataFrame:
    """Downsample or upsample each ``row_key`` in ``quotas`` from ``n_rows`` rows to ``n_wanted``.

    Rows with the same key are treated as interchangeable, and rows without a quota pass through unchanged. Only quotas
    that change the row count are joined, so ``df`` is not shuffled as long as those are small enough to broadcast.
    """
    changed_quotas = saved(
        quotas.filter("n_wanted != n_rows").selectExpr(
            "row_key", "int(n_wanted DIV n_rows) AS each", "n_wanted % n_rows AS extra"
        )
    )
    keyed = df.select(row_key.alias("row_key"), struct("*").alias("row"))
    replicated = keyed.join(with_auto_join_hint(changed_quotas), "row_key", "left")
    replicated = replicated.select(
        "row", explode(array_repeat(lit(0), coalesce("each", lit(1))))
    ).select("row.*")

    remainders = changed_quotas.filter("extra > 0")
    if remainders.isEmpty():
        return replicated
    representatives = keyed.join(
        with_auto_join_hint(remainders), "row_key"
    ).dropDuplicates(["row_key"])
    chunks = representatives.withColumn(
        "first", explode(sequence(lit(1), "extra", lit(COPIES_PER_CHUNK)))
    )
    copy_indices = sequence(
        "first", least("extra", col("first") + COPIES_PER_CHUNK - 1)
    )
    return replicated.union(
        chunks.repartition("row_key", "first")
        .select("row", explode(copy_indices))
        .select("row.*")
    )


def unwrap_with_text(wrapped: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``row`` struct and replace its ``text``, updating ``n_chars`` (if present) where the text changed."""
    with_new_text = wrapped.select("row", evaluate_once(text).alias("text"))
    field_types = {
        field.name: field.dataType for field in wrapped.schema["row"].dataType
    }
    columns = {name: col("row")[name] for name in field_types} | {"text": col("text")}
    if "n_chars" in field_types:
        length = F.length("text").cast(field_types["n_chars"])
        columns["n_chars"] = when(col("text") != col("row.text"), length).otherwise(
            columns["n_chars"]
        )
    return with_new_text.select(
        *(column.alias(name) for name, column in columns.items())
    )
