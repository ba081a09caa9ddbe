"""Global row numbers and ranks, computed without moving the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    lit,
    shiftright,
    struct,
    when,
)

from ledgerhound.functions.cells import magnitude_bucket
from ledgerhound.operators.joins import salted_join
from ledgerhound.sources.scratch import materialize

# A chunk spans 2^17 positions of a file, and a section 2^17 chunks.
BLOCK_BITS = 17


def sort_without_recompute(df: DataFrame, *sort_keys: Column | str) -> DataFrame:
    """Sort rows that cost more to compute than to shuffle, such as the output of a selective scan.

    `orderBy` first samples its input, which runs the input's last stage twice. Shuffling the rows
    beforehand makes that stage a cheap shuffle read.
    """
    return df.hint("rebalance").orderBy(*sort_keys)


def with_cumulative_weight(
    df: DataFrame, order_by: Sequence[str], weight: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add `weight_before`, the cumulative weight of all preceding rows, and `weight_total`.

    `order_by` lists non-null columns, from coarse to fine, that uniquely identify a row. The prefix sum
    is hierarchical: rows are summed within their block, block totals within the parent block and so on,
    so a task only sorts one block's direct children. Each `within` group is summed independently.
    """
    *block_keys, position = order_by
    block_window = Window.partitionBy(*within, *block_keys)
    local_prefix_sum = (
        F.sum(weight).over(
            block_window.orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
        )
        - weight
    )
    if not block_keys:
        return df.withColumns(
            {
                "weight_before": local_prefix_sum,
                "weight_total": F.sum(weight).over(block_window),
            }
        )
    totals_df = df.groupBy(*within, *block_keys).agg(
        F.sum(weight).alias("_block_weight")
    )
    offsets_df = with_cumulative_weight(
        totals_df, block_keys, col("_block_weight"), within
    ).drop("_block_weight")
    # The window reuses this join's shuffle. Without the hint, Spark may broadcast `df` instead.
    joined_df = df.join(offsets_df.hint("shuffle_hash"), [*within, *block_keys])
    return joined_df.withColumn(
        "weight_before", col("weight_before") + local_prefix_sum
    )


def reverse_cumulative_sum(df: DataFrame, position: str) -> DataFrame:
    """Replace each column except the integer `position` with its sum over the current and higher positions."""
    value_columns = [name for name in df.columns if name != position]
    chunked_df = df.withColumn("_chunk", shiftright(position, BLOCK_BITS))
    totals_df = chunked_df.groupBy("_chunk").agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )
    global_window = Window.orderBy(desc("_chunk"))
    chunk_window = Window.partitionBy("_chunk").orderBy(desc(position))
    offsets = struct(
        *(
            (F.sum(name).over(global_window) - col(name)).alias(name)
            for name in value_columns
        )
    )
    joined_df = chunked_df.join(
        totals_df.select("_chunk", offsets.alias("_above")).hint("shuffle_hash"),
        "_chunk",
    )
    return joined_df.select(
        position,
        *(
            (F.sum(name).over(chunk_window) + col("_above")[name]).alias(name)
            for name in value_columns
        )
    )


def assign_transaction_numbers(
    df: DataFrame, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Add `txn_no`, a consecutive one-based row number ordered by `file_no` and then `position`.

    The numbers depend only on those two columns, not on storage order or partitioning. Each file is
    split into sections and then chunks, so even a very large file is numbered in parallel.
    """
    levels = {
        "_files": magnitude_bucket(col("file_no")),
        "_section": struct(
            "file_no", shiftright("position", 2 * block_bits).alias("section")
        ),
        "_chunk": shiftright("position", block_bits),
    }
    numbered_df = with_cumulative_weight(
        df.withColumns(levels), [*levels, "position"], lit(1)
    )
    return numbered_df.select((col("weight_before") + 1).alias("txn_no"), *df.columns)


def with_rank_counts(df: DataFrame, value_column: str, row_id: str) -> DataFrame:
    """Add `rows_below`, the number of rows with a strictly smaller value, and `row_total`.

    Only distinct values are ranked, so ties add no ranking cost.
    """
    df = materialize(df, "ranked").rows
    frequencies_df = (
        df.filter(isnotnull(value_column))
        .groupBy(value_column)
        .agg(count("*").alias("_ties"))
    )
    ranked_df = with_cumulative_weight(
        frequencies_df.withColumn("_cell", magnitude_bucket(col(value_column))),
        ["_cell", value_column],
        col("_ties"),
    ).select(
        value_column,
        col("weight_before").alias("rows_below"),
        col("weight_total").alias("row_total"),
    )
    return salted_join(df, ranked_df, [value_column], spread_by=[row_id])


def ntile_from_position(
    position: Column, row_total: Column, num_buckets: int
) -> Column:
    """Return the one-based bucket for a zero-based position when rows are split into equal buckets.

    If the rows don't divide evenly, the first buckets get one extra row, as with SQL's NTILE.
    """
    bucket_size = call_function("div", row_total, lit(num_buckets))
    num_large_buckets = row_total % num_buckets
    large_bucket_index = call_function("div", position, bucket_size + 1)
    small_bucket_index = call_function(
        "div", position - num_large_buckets, greatest(bucket_size, lit(1))
    )
    return (
        when(large_bucket_index < num_large_buckets, large_bucket_index).otherwise(
            small_bucket_index
        )
        + 1
    ).cast("int")
