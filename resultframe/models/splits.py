"""Train/test splits keyed on the hall ticket, so the holdout is reproducible and consistent for each student."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, right, when


def is_held_out() -> Column:
    return right("hallticket", lit(1)).isin("0", "5")


def split(label_col: str, is_test: Column) -> Column:
    return (
        when(col(label_col).isNull(), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )


def is_train() -> Column:
    return col("split") == "train"
