"""Data quality checks that report their results as rows and never fail a job."""

import logging
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from ledgerhound import schemas
from ledgerhound.functions.features import HOURS_PER_DAY
from ledgerhound.functions.risk import MAX_SCORE, MIN_SCORE
from ledgerhound.operators.profiling import get_floating_point_columns, is_missing

log = logging.getLogger(__name__)


class ColumnRule(NamedTuple):
    """A not-null rule for a column, with optional inclusive bounds."""

    column: str
    minimum: int | None = None
    maximum: int | None = None


_DERIVED_RANGES = {
    "hour": (0, HOURS_PER_DAY - 1),
    "day": (1, None),
    "risk_score": (MIN_SCORE, MAX_SCORE),
}
SCORED_RULES = tuple(
    ColumnRule(name, *_DERIVED_RANGES.get(name, ())) for name in schemas.DERIVED.names
)


def _build_check(
    column: str, check_name: str, observed: Column, passed: Column
) -> Column:
    """Build the aggregate expression for one check result. A null `passed` (no data) counts as a pass."""
    return struct(
        lit(column).alias("column_name"),
        lit(check_name).alias("check_name"),
        observed.try_cast("long").alias("observed"),
        coalesce(passed, lit(True)).alias("passed"),
    )


def _build_zero_count_check(column: str, check_name: str, count: Column) -> Column:
    return _build_check(column, check_name, count, count == 0)


def build_column_checks(df: DataFrame, rules: Sequence[ColumnRule]) -> list[Column]:
    """Build null and range checks for existing columns. `build_table_checks` reports missing columns."""
    checks = []
    for column, minimum, maximum in (
        rule for rule in rules if rule.column in df.columns
    ):
        checks.append(
            _build_zero_count_check(column, "nulls", count_if(is_missing(df, column)))
        )
        if minimum is not None:
            checks.append(
                _build_check(column, "min", F.min(column), F.min(column) >= minimum)
            )
        if maximum is not None:
            checks.append(
                _build_check(column, "max", F.max(column), F.max(column) <= maximum)
            )
    return checks


def build_table_checks(df: DataFrame, expected_schema: StructType) -> list[Column]:
    """Build checks for total missing values, infinities per floating-point column and schema mismatches."""
    missing_cells = reduce(
        operator.add, (count_if(is_missing(df, name)) for name in df.columns)
    )
    checks = [_build_zero_count_check("*", "missing_cells", missing_cells)]
    for name in get_floating_point_columns(df):
        checks.append(
            _build_zero_count_check(
                name, "infinite", count_if(F.abs(name) == float("inf"))
            )
        )
    for field in expected_schema:
        if field.name not in df.columns:
            checks.append(_build_check(field.name, "present", lit(None), lit(False)))
        elif df.schema[field.name].dataType != field.dataType:
            checks.append(_build_check(field.name, "type", lit(None), lit(False)))
    return checks


def build_scored_ledger_checks(scored_df: DataFrame) -> list[Column]:
    """Build all checks for a scored ledger, skipping range checks on columns of the wrong type."""
    column_types = {field.name: field.dataType for field in scored_df.schema}
    rules = [
        (
            rule
            if column_types.get(rule.column) == schemas.DERIVED[rule.column].dataType
            else ColumnRule(rule.column)
        )
        for rule in SCORED_RULES
    ]
    return build_column_checks(scored_df, rules) + build_table_checks(
        scored_df, schemas.DERIVED
    )


def run_checks(df: DataFrame, checks: Sequence[Column]) -> DataFrame:
    """Run all checks in a single scan, returning column_name, check_name, observed and passed."""
    return df.agg(array(*checks).alias("checks")).select(inline("checks"))


def log_failed_checks(results: Iterable[Row]) -> list[Row]:
    """Log a warning for each failed check and return those checks."""
    failed = [result for result in results if not result.passed]
    for result in failed:
        log.warning(
            "Check %s failed on %s (observed: %s)",
            result.check_name,
            result.column_name,
            result.observed,
        )
    return failed


def count_constraint_violations(
    candidates_df: DataFrame, case_keys_df: DataFrame, types_df: DataFrame
) -> DataFrame:
    """Count the violations of each warehouse constraint that loading `candidates_df` would cause.

    `candidates_df` holds raw ledger rows, `case_keys_df` the `txn_no` values that cases reference,
    and `types_df` the type dimension. A row may violate several constraints.
    """
    null_counts = {
        f"not_null_{name}": count_if(isnull(name)) for name in schemas.PAYMENT_COLUMNS
    }
    # Pre-aggregate so the dimension join processes one row per type instead of one per payment.
    type_counts_df = candidates_df.groupBy("type").agg(
        F.count("type").alias("typed"),
        *(count.alias(name) for name, count in null_counts.items()),
    )
    value_violations_df = type_counts_df.join(
        types_df.select("type", lit(True).alias("known")), "type", "left"
    ).agg(
        *(F.sum(name).alias(name) for name in null_counts),
        F.sum(when(isnull("known"), col("typed"))).alias("type_in_dimension"),
    )
    # Check both the primary key and foreign key constraints with a single shuffle.
    all_keys_df = candidates_df.select("txn_no", lit(1).alias("rows")).union(
        case_keys_df.select("txn_no", lit(0))
    )
    key_violations_df = (
        all_keys_df.groupBy("txn_no")
        .agg(F.sum("rows").alias("rows"))
        .agg(
            F.sum(greatest(col("rows") - 1, lit(0))).alias("primary_key"),
            count_if(col("rows") == 0).alias("case_in_fact"),
        )
    )
    unpivoted_dfs = [
        df.unpivot([], df.columns, "constraint_name", "violations")
        for df in (key_violations_df, value_violations_df)
    ]
    return reduce(DataFrame.union, unpivoted_dfs).fillna(0)


def check_row_counts(
    relations: Mapping[str, DataFrame], must_have_rows: Sequence[str]
) -> DataFrame:
    """Return each relation's row count, marking empty relations in `must_have_rows` as failed."""
    row_count = F.count("*").alias("row_count")
    count_dfs = [
        df.agg(lit(name).alias("relation"), row_count) for name, df in relations.items()
    ]
    failed = col("relation").isin(*must_have_rows) & (col("row_count") == 0)
    return reduce(DataFrame.union, count_dfs).withColumn("passed", ~failed)
