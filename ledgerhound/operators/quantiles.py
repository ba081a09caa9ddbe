"""Exact quantiles for datasets of any size.

Spark's `percentile` collects every distinct value of a group in one task. This module instead counts
values per bucket, keeps only the buckets containing a target rank, and subdivides those until each
has one distinct value. Only counts are shuffled, and monetary values need two scans, rarely three.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
    posexplode,
    when,
)

from ledgerhound.functions.cells import magnitude_bucket
from ledgerhound.sources.scratch import materialize

# Enough sub-buckets for one-cent resolution in any bucket with values below ten million.
DEFAULT_NUM_BUCKETS = 2**22


def exact_quantiles(
    values_df: DataFrame,
    group_keys: Sequence[str],
    fractions: Sequence[float],
    num_buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Return the two adjacent values that bracket the quantile for each group and fraction.

    `values_df` has non-null `group_keys` and a numeric `value` column, whose nulls are ignored. Quantile
    q lies at position q * (n - 1) of the n sorted values. The result has the keys, `fraction`,
    `lower`, `upper` and `share`, the interpolation weight of `upper`; see `interpolate_quantile`.
    """
    values_df = values_df.filter(isnotnull("value")).select(
        *group_keys, "value", magnitude_bucket(col("value")).alias("region")
    )
    search_keys = [*group_keys, "fraction", "share", "side", "region"]
    is_unresolved = col("low") < col("high")

    buckets_df = _build_initial_buckets(values_df, group_keys, fractions)
    while True:
        rank_buckets = materialize(
            _find_rank_buckets(buckets_df, search_keys),
            "quantile-cells",
            unsettled=count_if(is_unresolved),
        )
        if not rank_buckets.figures["unsettled"]:
            break
        candidates_df = values_df.join(
            rank_buckets.for_join().filter(is_unresolved), [*group_keys, "region"]
        ).filter(col("value").between(col("low"), col("high")))
        normalized_value = (col("value") - col("low")).cast("double") / (
            col("high") - col("low")
        ).cast("double")
        refined_df = _compute_bucket_stats(
            candidates_df, [*search_keys, "rank"], floor(normalized_value * num_buckets)
        )
        resolved_df = rank_buckets.rows.filter(~is_unresolved).withColumns(
            {"before": col("rank"), "size": lit(1)}
        )
        buckets_df = refined_df.drop("cell").unionByName(resolved_df)

    return rank_buckets.rows.groupBy(*group_keys, "fraction", "share").agg(
        F.min("low").alias("lower"), F.max("low").alias("upper")
    )


def interpolate_quantile() -> Column:
    """Linearly interpolate the quantile from an `exact_quantiles` row, as a double."""
    lower = col("lower").cast("double")
    upper = col("upper").cast("double")
    return when(lower == upper, lower).otherwise(lower + (upper - lower) * col("share"))


def _compute_bucket_stats(
    values_df: DataFrame, group_keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Compute each bucket's size and range, and the count of the group's values in preceding buckets."""
    buckets_df = values_df.groupBy(*group_keys, bucket.alias("cell")).agg(
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    cumulative_window = (
        Window.partitionBy(*group_keys)
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return buckets_df.withColumn(
        "before", F.sum("size").over(cumulative_window) - col("size")
    )


def _build_initial_buckets(
    values_df: DataFrame, group_keys: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Build the coarsest buckets, replicated for the lower and upper rank of each quantile."""
    buckets_df = _compute_bucket_stats(
        values_df, group_keys, col("region")
    ).withColumnRenamed("cell", "region")
    position = col("fraction") * (col("count") - 1)
    return (
        buckets_df.withColumn(
            "count", F.sum("size").over(Window.partitionBy(*group_keys))
        )
        .withColumn(
            "fraction", explode(lit([float(fraction) for fraction in fractions]))
        )
        .withColumn("share", position - floor(position))
        .select(
            "*",
            posexplode(array(floor(position), ceil(position))).alias("side", "rank"),
        )
    )


def _find_rank_buckets(buckets_df: DataFrame, search_keys: Sequence[str]) -> DataFrame:
    """Find the bucket containing each target rank, and make the rank relative to that bucket's start."""
    rank_in_bucket = col("rank") - col("before")
    matched_df = buckets_df.filter(
        (rank_in_bucket >= 0) & (rank_in_bucket < col("size"))
    )
    return matched_df.select(*search_keys, rank_in_bucket.alias("rank"), "low", "high")
