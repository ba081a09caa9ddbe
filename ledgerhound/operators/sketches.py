"""Single-pass, fixed-memory approximations for statistics that are too expensive to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    element_at,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from ledgerhound.operators.profiling import QUARTILES

# Sketch sizes: a rank error of 1 in 5,000, up to 2^13 HLL registers, and 2^8 percentile buckets.
QUANTILE_ACCURACY = 5_000
DISTINCT_SKETCH_BITS = 13
PERCENTILE_SEARCH_DEPTH = 8

MAX_SKETCH_PARTITIONS = 4096


def _limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, because a single task has to merge the sketches from all partitions."""
    return df.coalesce(
        max(MAX_SKETCH_PARTITIONS, df.sparkSession.sparkContext.defaultParallelism)
    )


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the exact count, min and max, and quartiles within 0.02% rank error, per group and column."""

    def build_column_stats(name: str) -> Column:
        estimates = percentile_approx(name, list(QUARTILES.values()), QUANTILE_ACCURACY)
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            F.min(name).alias("min_value"),
            *(estimates[i].alias(quartile) for i, quartile in enumerate(QUARTILES)),
            F.max(name).alias("max_value"),
        )

    grouped = _limit_sketch_partitions(df.dropna(subset=list(by))).groupBy(*by)
    return grouped.agg(
        array(*map(build_column_stats, columns)).alias("columns")
    ).select(*by, inline("columns"))


def approximate_count_distinct(column: str) -> Column:
    """Return an aggregate that estimates the distinct count of a non-null column, typically within 1%.

    The HLL sketch starts at a few bytes and grows with the group. For the same accuracy,
    `approx_count_distinct` would allocate kilobytes for each of millions of tiny groups.
    """
    estimate = hll_sketch_estimate(
        hll_sketch_agg(xxhash64(column), DISTINCT_SKETCH_BITS)
    )
    return greatest(least(estimate, count("*")), lit(1))


def with_approximate_percentile(df: DataFrame, column: str) -> DataFrame:
    """Add `approx_percentile`, the approximate percentage of rows with a strictly smaller value.

    Each row binary-searches 255 evenly spaced quantiles from a sketch, which avoids sorting or
    shuffling rows. The estimate is within half a percentage point and never decreases as the value grows.
    """
    num_buckets = 2**PERCENTILE_SEARCH_DEPTH
    fractions = expr(
        f"array({', '.join(f'{i / num_buckets}D' for i in range(1, num_buckets))})"
    )
    cut_points = (
        _limit_sketch_partitions(df)
        .agg(percentile_approx(column, fractions, QUANTILE_ACCURACY))
        .scalar()
    )
    search_df = df.withColumns({"_cuts": cut_points, "_below": lit(0)})
    for stride in (2**power for power in reversed(range(PERCENTILE_SEARCH_DEPTH))):
        next_index = col("_below") + stride
        is_above_cut = element_at("_cuts", next_index) < col(column)
        search_df = search_df.withColumn(
            "_below", when(is_above_cut, next_index).otherwise(col("_below"))
        )
    return search_df.select(
        *df.columns,
        (col("_below") * 100.0 / (num_buckets - 1)).alias("approx_percentile"),
    )
