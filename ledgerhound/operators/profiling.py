"""Exact profiling for any DataFrame: shape, duplicates, value counts and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    nanvl,
    posexplode,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, FloatType, NumericType

from ledgerhound.operators.quantiles import exact_quantiles, interpolate_quantile
from ledgerhound.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATISTICS = ("count", "mean", "std", "min", *QUARTILES, "max")
MAX_CLASSES = 10_000


def get_numeric_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def get_floating_point_columns(rows: DataFrame) -> list[str]:
    return [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]


def is_missing(rows: DataFrame, column: str) -> Column:
    """Check whether a value is null, or NaN in a floating-point column."""
    return (
        isnull(column) | isnan(column)
        if column in get_floating_point_columns(rows)
        else isnull(column)
    )


def overview(rows: DataFrame) -> DataFrame:
    """Return each column's name, type and missing value count, along with the table's row count."""
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            count_if(is_missing(rows, field.name)).alias("null_count"),
        )
        for field in rows.schema
    ]
    return rows.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def duplicate_rows(rows: DataFrame) -> DataFrame:
    """Count rows that are duplicates across all columns, excluding the first occurrence of each."""
    counts_df = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    return counts_df.agg(
        coalesce(F.sum(col("_copies") - 1), lit(0)).alias("duplicate_rows")
    )


def value_counts(
    rows: DataFrame, columns: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Count occurrences of each non-null value in the given columns, weighting each row by `weight`."""
    strings_df = rows.select(
        lit(weight).alias("_weight"), *(col(name).cast("string") for name in columns)
    )
    values_df = strings_df.unpivot(
        ["_weight"], list(columns), "column_name", "item"
    ).filter(isnotnull("item"))
    return values_df.groupBy("column_name", "item").agg(
        F.sum("_weight").alias("value_count")
    )


def with_percent(counts_df: DataFrame) -> DataFrame:
    """Add each value's percentage of its column's non-null total to a `value_counts` result."""
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("value_count").alias("total")
    )
    return counts_df.join(broadcast(totals_df), "column_name").select(
        *counts_df.columns,
        (col("value_count") * 100.0 / col("total")).alias("value_percent"),
    )


def crosstab(rows: DataFrame, feature: str, label: str) -> DataFrame:
    """Count rows for every combination of observed `feature` and `label` values, including zero counts.

    `label` is a class column, so more than 10,000 distinct values raise an error. Rows with a null
    in either column are excluded.
    """
    grouped = rows.dropna(subset=[feature, label]).groupBy(feature, label)
    counts = materialize(grouped.agg(count("*").alias("row_count")), "crosstab")
    classes = [
        row[0] for row in counts.rows.select(label).distinct().take(MAX_CLASSES + 1)
    ]
    if len(classes) > MAX_CLASSES:
        raise ValueError(f"{label} has too many values to be a class column")
    labels = lit(classes).cast(ArrayType(rows.schema[label].dataType))
    zero_counts_df = counts.rows.select(
        feature, explode(labels).alias(label), lit(0).alias("row_count")
    )
    return (
        counts.rows.unionByName(zero_counts_df)
        .groupBy(feature, label)
        .agg(F.sum("row_count").alias("row_count"))
    )


def describe(
    rows: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and interpolated quartiles.

    The result has one row per numeric column and `by` group; rows with a null in `by` are excluded.
    Undefined statistics are null.
    """
    columns = list(
        columns or (name for name in get_numeric_columns(rows) if name not in by)
    )
    numeric_df = rows.dropna(subset=list(by)).select(
        *by,
        *(nanvl(col(name).cast("double"), lit(None)).alias(name) for name in columns),
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("count"),
            avg(name).alias("mean"),
            stddev_samp(name).alias("std"),
            F.min(name).alias("min"),
            F.max(name).alias("max"),
        )
        for name in columns
    ]
    aggregated_df = numeric_df.groupBy(*by).agg(array(*column_stats).alias("columns"))
    moments_df = aggregated_df.select(
        *by, posexplode("columns").alias("place", "moments")
    ).select(*by, "place", "moments.*")

    # Identify columns by index rather than name: small integer keys are far cheaper to hash.
    group_keys = [*by, "place"]
    values_df = numeric_df.select(
        *by, posexplode(array(*columns)).alias("place", "value")
    )
    quartiles_df = (
        exact_quantiles(
            values_df.withColumn("place", col("place").cast("short")),
            group_keys,
            list(QUARTILES.values()),
        )
        .groupBy(*group_keys)
        .agg(
            *(
                F.max(when(col("fraction") == q, interpolate_quantile())).alias(name)
                for name, q in QUARTILES.items()
            )
        )
    )
    return moments_df.join(quartiles_df, group_keys, "left").select(
        *by, "column_name", *STATISTICS
    )
