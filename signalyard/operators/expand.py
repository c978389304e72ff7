"""Expand one row per file into rows of that file's contents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# An output row may hold a megabyte of arrays, so keep batches small.
ROWS_PER_BATCH = 64


def _to_python_value(cell: pa.Scalar) -> object:
    """Convert an Arrow scalar to a Python value, returning binary data as a zero-copy view."""
    is_binary = pa.types.is_binary(cell.type) or pa.types.is_large_binary(cell.type)
    return memoryview(cell.as_buffer()).cast("B") if is_binary else cell.as_py()


def spread(df: DataFrame, key: str, min_tasks: int = 1) -> DataFrame:
    """Repartition by ``key`` across all cores. Otherwise Spark would size tasks by the few bytes of each file name."""
    return df.repartition(
        max(df.sparkSession.sparkContext.defaultParallelism, min_tasks), key
    )


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_columns: Sequence[str],
    schema: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Call ``func`` on each row's ``input_columns`` and emit a row for each tuple it yields, typed by ``schema``.

    The columns of ``df``, except those in ``drop``, are repeated on each output row. Results are
    streamed, so a large file never has to be held in memory fully decoded.
    """
    result_schema = StructType.fromDDL(schema)
    result_type = to_arrow_type(result_schema)
    passthrough_schema = df.drop(*drop).schema

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = enumerate(zip(*[batch[name] for name in input_columns]))
            results = (
                (index, result)
                for index, cells in inputs
                for result in func(*map(_to_python_value, cells))
            )
            while chunk := list(islice(results, ROWS_PER_BATCH)):
                indexes, rows = zip(*chunk)
                passthrough_arrays = [
                    batch[name].take(pa.array(indexes))
                    for name in passthrough_schema.names
                ]
                yield pa.record_batch(
                    passthrough_arrays + pa.array(rows, result_type).flatten(),
                    passthrough_schema.names + result_schema.names,
                )

    return df.mapInArrow(
        expand_batches, StructType(passthrough_schema.fields + result_schema.fields)
    )
