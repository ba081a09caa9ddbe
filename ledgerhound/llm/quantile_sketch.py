"""Mergeable quantile sketches of non-negative values, stored as DataFrames.

A sketch counts values in logarithmic buckets (Masson et al., "DDSketch", 2019). Its size depends on
the value range rather than the row count, and every quantile has a relative error of at most 1%.
Merging sums the bucket counts, so results are independent of partitioning and merge order.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, isnotnull, log, when

RELATIVE_ERROR = 0.01
GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# The zero bucket sorts below the bucket of every positive double, and its value underflows back to zero.
ZERO_BUCKET = -100_000


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per combination of `keys`, as rows of `cell` (the bucket index) and `count`."""
    bucket = when(
        col(value_col) > 0, ceil(log(value_col) / math.log(GROWTH))
    ).otherwise(ZERO_BUCKET)
    return df.filter(isnotnull(value_col)).groupBy(*keys, bucket.alias("cell")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys`, for example to combine batches or roll up finer groups."""
    return sketches.groupBy(*keys, "cell").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's `count` and, per named probability, the smallest value whose CDF reaches it."""
    window = Window.partitionBy(*keys)
    cumulative_df = sketches.withColumns(
        {
            "so_far": F.sum("count").over(window.orderBy("cell")),
            "all": F.sum("count").over(window),
        }
    )
    bucket_value = 2 * F.pow(GROWTH, "cell") / (1 + GROWTH)
    rank_conditions = {
        name: col("so_far") >= prob * col("all") for name, prob in probabilities.items()
    }
    quantile_cols = [
        F.min(when(condition, bucket_value)).alias(name)
        for name, condition in rank_conditions.items()
    ]
    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("count"), *quantile_cols
    )
