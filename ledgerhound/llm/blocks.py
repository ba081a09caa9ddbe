"""Helpers for running NumPy code in Spark tasks on blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerhound.llm import arrays

# Small enough to fit in the CPU cache, and large enough to amortize NumPy call overhead.
BLOCK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already sets a limit.

    By default a text batch can reach 64 MB, and both the JVM and the Python worker hold several
    off-heap copies. The setting is not restored, because the operators' results are evaluated lazily.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def _byte_sizes(column: pa.Array) -> np.ndarray:
    sizes = (
        column.value_lengths()
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    return sizes.fill_null(0).to_numpy()


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of rows with at most `max_bytes` bytes in `column`. An oversized row gets its own block."""
    for batch in batches:
        for row_slice in arrays.slice_by_size(_byte_sizes(batch[column]), max_bytes):
            yield batch[row_slice]


def block_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on blocks of its input columns, sized by the first column."""

    def apply_to_blocks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in arrays.slice_by_size(_byte_sizes(columns[0]), BLOCK_BYTES):
                yield func(*(column[row_slice] for column in columns))

    configure_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_to_blocks, return_type)


def iter_group_blocks(
    batches: Iterable[pa.RecordBatch], key_col: str, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `key_col` into blocks of complete groups: at most `max_rows` rows, or a single group."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        group_starts = arrays.run_starts(
            combined[key_col].to_numpy(zero_copy_only=False)
        )
        for group_slice in arrays.slice_by_size(np.diff(group_starts), max_rows):
            yield combined[
                group_starts[group_slice.start] : group_starts[group_slice.stop]
            ]
        pending = [combined[group_starts[-1] :]]
    yield from pending


def sum_partition_matrices(
    df: DataFrame,
    partition_func: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply `partition_func` to each partition of `df` and sum the resulting matrices.

    Spark aggregates by row index, so the driver collects only one matrix regardless of the task count.
    """
    value_cols = [f"column_{index}" for index in range(shape[1])]

    def emit_nonzero_rows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrix = partition_func(batches)
        row_indices = np.flatnonzero(matrix.any(axis=1))
        yield pa.record_batch(
            [row_indices, *np.ascontiguousarray(matrix[row_indices].T, np.float64)],
            ["row", *value_cols],
        )

    configure_arrow_batch_size(df.sparkSession)
    partials_df = df.mapInArrow(
        emit_nonzero_rows,
        ", ".join(["row long", *(f"{name} double" for name in value_cols)]),
    )
    sums_table = (
        partials_df.groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .toArrow()
    )
    total = np.zeros(shape)
    total[sums_table["row"].to_numpy()] = np.column_stack(
        [sums_table[name].to_numpy() for name in value_cols]
    )
    return total
