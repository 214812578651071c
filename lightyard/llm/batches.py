"""Helpers to run NumPy code over a text column in bounded chunks and join the results back."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lightyard.llm.text import offsets, find_runs

CHUNK_BYTES = 2**20
SPANS_TYPE = "array<struct<start int, stop int>>"

_ROW_OVERHEAD = 64
_MAX_ID = 2**63 - 1
_SUM_BLOCK_SIZE = 2**16
_SUM_SALTS = 16

Model = TypeVar("Model")


class BroadcastModel(Generic[Model]):
    """A model of bounded size, broadcast once per executor along with its class definition."""

    def __init__(self, spark: SparkSession, model: Model):
        self._packed = spark.sparkContext.broadcast(cloudpickle.dumps(model))
        self._model = None

    @property
    def value(self) -> Model:
        if self._model is None:
            self._model = cloudpickle.loads(self._packed.value)
        return self._model


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_chunk_slices(
    sizes: Sequence[int] | np.ndarray, limit: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split rows into chunks that exceed ``limit`` bytes by at most the size of their last row."""
    starts, lengths = find_runs(offsets(np.add(sizes, _ROW_OVERHEAD))[:-1] // limit)
    return (slice(start, start + length) for start, length in zip(starts, lengths))


def iter_text_chunks(
    column: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield the row slice and values of each chunk of a binary column, treating nulls as empty."""
    texts = [text or b"" for text in column.to_pylist()]
    for row_slice in iter_chunk_slices([len(text) for text in texts], limit):
        yield row_slice, texts[row_slice]


def text_bytes() -> Column:
    return col("text").cast("binary").alias("text")


def apply_text_udf(
    func: Callable[[list[bytes]], Sequence], ddl: str, limit: int = CHUNK_BYTES
) -> Column:
    """Apply ``func`` to ``text`` in chunks and return a struct column with the schema ``ddl``.

    For each chunk, ``func`` returns one sequence of values per struct field.
    """
    fields = list(arrow_schema(ddl))

    def process_batch(column: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(fields))]
        for _, texts in iter_text_chunks(column, limit):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(func(texts), fields)
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in downstream filters.
    return arrow_udf(process_batch, ddl).asNondeterministic()(text_bytes())


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(docs, "result")
    docs = docs.withColumn(temp_col, struct)
    fields = docs.schema[temp_col].dataType.names
    return docs.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def unique_column_name(docs: DataFrame, name: str) -> str:
    while name in map(str.lower, docs.columns):
        name += "_"
    return name


def row_key() -> list[Column]:
    """Return the join key: a non-null ``id`` and a text hash, ``variant``, for duplicate IDs."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID))
    return [doc_id.alias("id"), F.hash("text").alias("variant")]


def annotate(
    docs: DataFrame, results: DataFrame, struct_fn: Callable[[Column], Column]
) -> DataFrame:
    """Left-join ``results`` on the row key and add the fields of ``struct_fn(match)`` as columns.

    ``results`` must be unique by row key. ``match`` is a struct of the columns of ``results``, or
    null for an unmatched row.
    """
    key_col = unique_column_name(docs, "key")
    match_col = unique_column_name(docs, "found")
    right = results.select(
        F.struct("id", "variant").alias(key_col), F.struct("*").alias(match_col)
    )
    joined = docs.withColumn(key_col, F.struct(*row_key())).join(right, key_col, "left")
    return with_struct_fields(joined, struct_fn(col(match_col))).drop(
        key_col, match_col
    )


def with_array_column(docs: DataFrame, results: DataFrame, name: str) -> DataFrame:
    """Join the array column ``name`` from ``results``, using an empty array for unmatched rows."""
    empty = array().cast(results.schema[name].dataType)
    return annotate(
        docs, results, lambda row: F.struct(coalesce(row[name], empty).alias(name))
    )


def sum_over_tasks(
    df: DataFrame,
    partition_fn: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``partition_fn`` computes for each partition.

    Uses a salted two-stage aggregation by block, so neither a task nor the driver holds more than
    one full vector.
    """
    ddl = "block int, values binary"
    schema = arrow_schema(ddl)

    def to_record_batch(block: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([[block], [values.astype(np.float64).tobytes()]], schema)

    def compute_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(batches).ravel()
        for block in range(0, size, _SUM_BLOCK_SIZE):
            if (values := vector[block : block + _SUM_BLOCK_SIZE]).any():
                yield to_record_batch(block, values)

    def sum_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, values in zip(batch["block"].to_pylist(), batch["values"]):
                totals[block] = totals.get(block, 0) + np.frombuffer(values.as_py())
        return (to_record_batch(block, values) for block, values in totals.items())

    block_sums = (
        df.mapInArrow(compute_blocks, ddl)
        .withColumn("salt", spark_partition_id() % _SUM_SALTS)
        .repartition("block", "salt")
        .mapInArrow(sum_blocks, ddl)
        .repartition("block")
        .mapInArrow(sum_blocks, ddl)
    )
    total = np.zeros(size)
    for block, values in block_sums.collect():
        total[block : block + _SUM_BLOCK_SIZE] = np.frombuffer(values)
    return total
