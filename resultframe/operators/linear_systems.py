"""Solve symmetric positive definite systems whose vectors are DataFrames of ``key`` and ``value``."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from resultframe.storage.scratch import staged

LinearMap = Callable[[DataFrame], DataFrame]


def conjugate_gradient(
    rhs: DataFrame, matvec: LinearMap, preconditioner: LinearMap, tolerance: float
) -> DataFrame:
    """Solve ``matvec(x) = rhs``, stopping once the residual has shrunk by the factor ``tolerance``.

    ``preconditioner`` approximates the inverse of ``matvec``. A closer approximation needs fewer iterations, and an
    exact inverse needs only one.
    """

    def apply_and_dot(
        state: DataFrame, linear_map: LinearMap, input_col: str, output_col: str
    ) -> tuple[DataFrame, float]:
        """Apply ``linear_map`` to ``input_col`` as ``output_col``; return the new state and their inner product."""
        mapped = linear_map(
            state.select("key", col(input_col).alias("value"))
        ).withColumnRenamed("value", output_col)
        state = staged(state.drop(output_col).join(mapped, "key"))
        return (
            state,
            state.agg(F.sum(col(input_col) * col(output_col))).first()[0] or 0.0,
        )

    initial_state = rhs.selectExpr(
        "key", "0D AS solution", "value AS residual", "0D AS direction"
    )
    state, error = apply_and_dot(
        initial_state, preconditioner, "residual", "correction"
    )
    threshold = error * tolerance**2
    prev_error = math.inf
    while error > threshold:
        state = state.withColumn(
            "direction", col("correction") + error / prev_error * col("direction")
        )
        state, curvature = apply_and_dot(state, matvec, "direction", "effect")
        step_size, prev_error = error / curvature, error
        state = state.withColumn(
            "solution", col("solution") + step_size * col("direction")
        )
        state = state.withColumn(
            "residual", col("residual") - step_size * col("effect")
        )
        state, error = apply_and_dot(state, preconditioner, "residual", "correction")
    return state.select("key", col("solution").alias("value"))


def build_block_preconditioner(
    upper_triangle: DataFrame, block_id: Callable[[str], Column]
) -> LinearMap:
    """Build a block Jacobi preconditioner that solves each block independently within a single task.

    ``upper_triangle`` holds the within-block coefficients as ``key_a`` <= ``key_b`` and ``value``. Duplicate entries
    are summed.
    """

    def solve_block(vector: pa.Table, coefficients: pa.Table) -> pa.Table:
        keys = vector["key"].combine_chunks()
        a, b = (
            pc.index_in(coefficients[name], keys).to_numpy()
            for name in ("key_a", "key_b")
        )
        half_matrix = np.zeros((len(keys), len(keys)))
        np.add.at(
            half_matrix,
            (a, b),
            coefficients["value"].to_numpy() / np.where(a == b, 2, 1),
        )
        return pa.table(
            {
                "key": keys,
                "value": np.linalg.solve(
                    half_matrix + half_matrix.T, vector["value"].to_numpy()
                ),
            }
        )

    def precondition(vector: DataFrame) -> DataFrame:
        blocks = vector.withColumn("block", block_id("key")).groupBy("block")
        cogrouped = blocks.cogroup(
            upper_triangle.withColumn("block", block_id("key_a")).groupBy("block")
        )
        return cogrouped.applyInArrow(solve_block, vector.schema)

    return precondition
