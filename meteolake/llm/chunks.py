"""Run vectorised code in Spark tasks on chunks of bounded size.

Intermediate arrays use many times the memory of the input text, so Arrow batches are first split by byte size.
Individual values are never split, so a very long text produces an oversized chunk.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meteolake.operators.frames import unused_column_name

CHUNK_BYTES = 2 * 2**20
# Partial sums are shuffled in slices of `SLICE_LENGTH` elements, from at most `PARTIAL_SUMS` tasks.
SLICE_LENGTH = 4096
PARTIAL_SUMS = 16_384

Columns = Sequence[pa.Array | np.ndarray | Sequence]


def cut(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Split equal-length columns into chunks of consecutive rows with about `CHUNK_BYTES` of string or binary data."""
    row_sizes = np.ones(len(columns[0]), np.int64)
    for column in columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    chunk_starts = np.flatnonzero(
        np.diff(np.cumsum(row_sizes) // CHUNK_BYTES, prepend=-1)
    )
    for start, end in pairwise([*chunk_starts, len(row_sizes)]):
        yield [column[start:end] for column in columns]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_computed_columns(
    df: DataFrame,
    input_columns: Sequence[Column],
    compute_fn: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute_fn` to chunks of `input_columns`, with one result per row."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in cut(batch.flatten()):
                yield _to_record_batch(
                    compute_fn(*columns), arrow_schema
                ).to_struct_array()

    # Mark the UDF as nondeterministic so the optimiser does not evaluate it again for a filter on its result.
    compute_udf = F.arrow_udf(process_batches, result_type).asNondeterministic()
    input_struct = F.struct(
        *[column.alias(f"input_{index}") for index, column in enumerate(input_columns)]
    )
    result_column = unused_column_name("computed", df)
    computed = df.withColumn(result_column, compute_udf(input_struct))
    return computed.withColumns(
        {name: F.col(result_column)[name] for name in result_type.names}
    ).drop(result_column)


def map_batches(
    df: DataFrame,
    partition_fn: Callable[[Iterator[list[pa.Array]]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `partition_fn` to each partition's chunks using `mapInArrow`. It must yield the columns in `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(
            chunk for batch in batches for chunk in cut(batch.columns)
        ):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def sum_over_batches(
    df: DataFrame, accumulate_fn: Callable[..., None], shape: tuple[int, ...]
) -> np.ndarray:
    """Aggregate `df` into an array of fixed `shape`, using `accumulate_fn(total, *columns)` to add each chunk in place.

    Each task computes one partial sum. These are merged slice by slice on the executors, so only the final sum is
    collected to the driver.
    """

    def compute_partial_sums(chunks: Iterator[list[pa.Array]]) -> Iterator[Columns]:
        total = np.zeros(shape)
        for columns in chunks:
            accumulate_fn(total, *columns)
        for start in range(0, total.size, SLICE_LENGTH):
            if (values := total.ravel()[start : start + SLICE_LENGTH]).any():
                yield [start], [values.tobytes()]

    def merge_partial_sums(chunks: Iterator[list[pa.Array]]) -> Iterator[Columns]:
        totals = defaultdict(float)
        for starts, slices in chunks:
            for start, values in zip(starts.to_pylist(), slices.to_pylist()):
                totals[start] += np.frombuffer(values)
        yield list(totals), [values.tobytes() for values in totals.values()]

    schema = "start long, slice binary"
    partial_sums = map_batches(df.coalesce(PARTIAL_SUMS), compute_partial_sums, schema)
    result = np.zeros(shape)
    for start, values in map_batches(
        partial_sums.repartition("start"), merge_partial_sums, schema
    ).collect():
        result.ravel()[start : start + SLICE_LENGTH] = np.frombuffer(values)
    return result
