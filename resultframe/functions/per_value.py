"""Arrow UDF wrappers that apply a Python helper to columns in batches.

Helper modules are pickled by value, so executors do not need this package installed. A helper may therefore
depend only on the modules registered here, the standard library, NumPy and PyArrow.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from resultframe.functions import (
    file_bytes,
    json_scan,
    markup,
    packed,
    slices,
    strict_json,
)
from resultframe.session import setting

for _module in (file_bytes, json_scan, markup, packed, slices, strict_json):
    cloudpickle.register_pickle_by_value(_module)

TextMapper = Callable[[str], object]

_BATCH_BYTES = 2**21


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Cap Arrow batches at a few megabytes, rather than thousands of long strings, for actions run in this context."""
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
    )


def map_texts(helper: TextMapper, returns: str, texts: Column | str) -> Column:
    """Apply ``helper`` once to each distinct string in a batch. Nulls are preserved."""
    return map_texts_with_factory(lambda: helper, returns, texts)


def map_texts_with_factory(
    helper_factory: Callable[[], TextMapper], returns: str, texts: Column | str
) -> Column:
    """Like ``map_texts``, but create a new helper for each batch. Intended for helpers that keep a cache."""
    spark_type = DataType.fromDDL(returns)
    return _called_once(
        _make_distinct_text_mapper(helper_factory, spark_type), spark_type
    )(texts)


def map_text_lists(
    helper: TextMapper, returns: str, text_arrays: Column | str
) -> Column:
    """Like ``map_texts``, but for each element of a string array column. A null array becomes an empty array."""
    spark_type = DataType.fromDDL(returns)
    map_distinct = _make_distinct_text_mapper(lambda: helper, spark_type)

    def map_elements(batch: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            pc.subtract(batch.offsets, batch.offsets[0]), map_distinct(batch.flatten())
        )

    return _called_once(map_elements, ArrayType(spark_type))(text_arrays)


def map_rows(helper: Callable, returns: str, *columns: Column | str) -> Column:
    """Apply ``helper`` to each row's ``columns``. The result is null where the first column is null."""
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def map_batch(*batch: pa.Array) -> pa.Array:
        return slices.apply_to_rows(helper, batch, arrow_type)

    return _called_once(map_batch, spark_type)(*columns)


def flat_map_rows(
    df: DataFrame,
    helper: Callable[..., Iterable[tuple]],
    returns: str,
    n_passthrough: int = 0,
) -> DataFrame:
    """Emit one row per tuple that ``helper`` yields, prefixed with the input row's first ``n_passthrough`` columns.

    ``helper`` receives the remaining columns. Output is flushed every few megabytes, so a single input row may
    produce more data than fits in a task's memory.
    """
    schema = StructType(
        [*df.schema.fields[:n_passthrough], *StructType.fromDDL(returns)]
    )
    arrow_type = to_arrow_type(schema)

    def flat_map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row_slice in slices.iter_row_slices(batch.columns)
            for row in row_slice
        )
        buffer, n_bytes = [], 0
        for output_row in (
            row[:n_passthrough] + result
            for row in input_rows
            for result in helper(*row[n_passthrough:])
        ):
            buffer.append(output_row)
            n_bytes += sum(
                len(value) if isinstance(value, (str, bytes)) else 8
                for value in output_row
            )
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))

    return df.mapInArrow(flat_map_batches, schema)


def _make_distinct_text_mapper(
    helper_factory: Callable[[], TextMapper], returns: DataType
) -> Callable[[pa.Array], pa.Array]:
    arrow_type = to_arrow_type(returns)

    def map_distinct(batch: pa.Array) -> pa.Array:
        encoded = batch.dictionary_encode()
        return slices.apply_to_rows(
            helper_factory(), [encoded.dictionary], arrow_type
        ).take(encoded.indices)

    return map_distinct


def _called_once(function: Callable, returns: DataType) -> Callable[..., Column]:
    """Create an Arrow UDF marked as nondeterministic to avoid repeated evaluation.

    Otherwise the optimiser duplicates the call into every filter on its result, and the input is parsed twice.
    """
    return arrow_udf(function, returns).asNondeterministic()
