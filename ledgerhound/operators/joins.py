"""Lookup joins that keep partitions balanced when the join key is skewed.

Spark splits a skewed join automatically only when both sides come directly from a shuffle. A lookup
table that was just aggregated on the join key does not, so these joins distribute hot keys explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    pmod,
    struct,
    when,
    xxhash64,
)

from ledgerhound.sources.scratch import Materialized

SALTS = 1024
HEAVY_KEYS = 10_000
HEAVY_FROM_ROWS = 1_000


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join the lookup `table`, which has one row per key, to `rows` using salted keys.

    Each key's rows are distributed over up to 1024 tasks by a hash of the `spread_by` columns. Lookup
    rows are replicated only for the salts that occur, which avoids exploding the table at the cost
    of a second, narrow scan of `rows`.
    """
    salted_df = rows.withColumn("_salt", pmod(xxhash64(*spread_by), SALTS))
    replicated_df = table.join(
        salted_df.select(*join_keys, "_salt").distinct(), list(join_keys)
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], "left").drop("_salt")


def size_aware_join(
    rows: DataFrame,
    table: Materialized,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join a table of known size, using a broadcast join if it is small and a salted join otherwise."""
    if table.is_small:
        return rows.join(table.for_join(), list(join_keys), "left")
    return salted_join(rows, table.rows, join_keys, spread_by)


def skew_aware_join(
    rows: DataFrame, table: DataFrame, key: str, weight: str, row_id: str
) -> DataFrame:
    """Left-join a lookup table whose `weight` column is an upper bound on each key's row count.

    Up to 10,000 of the hottest keys are broadcast, and their rows are shuffled by the unique `row_id`,
    which must have the key's type. All other keys use a shuffle join: each has few rows or under a
    ten-thousandth of the total weight. `rows` is scanned only once.
    """
    value_columns = [name for name in table.columns if name not in (key, weight)]
    lookup_df = table.filter(isnotnull(key)).select(
        key, weight, struct(*value_columns).alias("_found")
    )
    hot_keys_df = (
        lookup_df.filter(col(weight) >= HEAVY_FROM_ROWS)
        .orderBy(desc(weight), key)
        .limit(HEAVY_KEYS)
    )
    rekeyed_df = rows.join(
        broadcast(hot_keys_df.select(key, col("_found").alias("_heavy"))), key, "left"
    ).withColumn("_route", when(isnull("_heavy"), col(key)).otherwise(col(row_id)))
    joined_df = rekeyed_df.join(
        lookup_df.select(col(key).alias("_route"), "_found"), "_route", "left"
    )
    lookup_values = coalesce("_heavy", "_found")
    left_columns = [f"`{name.replace('`', '``')}`" for name in rows.columns]
    return joined_df.select(
        *left_columns, *(lookup_values[name].alias(name) for name in value_columns)
    )
