"""Data profiling queries over the raw, unfiltered ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from ledgerhound import schemas
from ledgerhound.operators import profiling, sketches
from ledgerhound.queries.plain_sql import (
    PAYMENT_COLUMNS,
    rounded_division_sql,
    statistics,
)
from ledgerhound.queries.quality import IMPOSSIBLE_AMOUNTS_SQL
from ledgerhound.reports import ledger_profile
from ledgerhound.sources.inputs import read_input

_STATISTIC_COLUMNS = 'count, mean, std, "min", p25, p50, p75, "max"'


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "ledger").drop("txn_no")


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, data type and null count of each payment column."""
    return profiling.overview(_read_payments(spark, data_dir))


OVERVIEW_SQL = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
        count(*) AS row_count, count(*) - count({field.name}) AS null_count FROM ledger"""
    for field in schemas.PAYMENT
)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows across all eleven payment columns, excluding first occurrences."""
    return profiling.duplicate_rows(_read_payments(spark, data_dir))


DUPLICATE_ROWS_SQL = f"""
SELECT (SELECT count(*) FROM ledger) - count(*) AS duplicate_rows FROM (SELECT DISTINCT {PAYMENT_COLUMNS} FROM ledger)
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the payment type, fraud label and legacy flag, most frequent first."""
    counts_df = profiling.value_counts(
        _read_payments(spark, data_dir), ["type", "isfraud", "isflaggedfraud"]
    )
    return profiling.with_percent(counts_df).orderBy(
        "column_name", desc("value_count"), "item"
    )


VALUE_COUNTS_SQL = """
SELECT column_name, item, count(*) AS value_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS value_percent
FROM (SELECT type, CAST(isfraud AS TEXT) AS isfraud, CAST(isflaggedfraud AS TEXT) AS isflaggedfraud FROM ledger)
    UNPIVOT (item FOR column_name IN (type, isfraud, isflaggedfraud))
GROUP BY column_name, item ORDER BY 1, 3 DESC, 2
"""


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric payment column."""
    return profiling.describe(_read_payments(spark, data_dir))


DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{field.name}' AS column_name, {statistics(field.name)} FROM ledger"
    for field in schemas.PAYMENT
    if field.dataType != schemas.TEXT
)


def explore_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ledger's shape, nulls, duplicates, value counts and statistics in one long-format table."""
    return ledger_profile.explore(_read_payments(spark, data_dir))


EXPLORE_LEDGER_SQL = f"""
SELECT 'rows' AS measure, '' AS column_name, '' AS item, CAST(count(*) AS DOUBLE) AS value FROM ledger
UNION ALL SELECT 'columns', '', '', 11
UNION ALL SELECT 'duplicate_rows', '', '', duplicate_rows FROM ({DUPLICATE_ROWS_SQL})
UNION ALL SELECT 'nulls', column_name, '', null_count FROM ({OVERVIEW_SQL})
UNION ALL SELECT 'value_count', column_name, item, value_count FROM ({VALUE_COUNTS_SQL})
    WHERE column_name IN ('type', 'isfraud')
UNION ALL SELECT 'value_percent', column_name, item, value_percent FROM ({VALUE_COUNTS_SQL})
    WHERE column_name = 'isfraud'
UNION ALL SELECT measure, column_name, '', value
    FROM ({DESCRIBE_SQL}) UNPIVOT INCLUDE NULLS (value FOR measure IN ({_STATISTIC_COLUMNS}))
"""


def type_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate payment type and fraud label, filling missing combinations with 0."""
    return profiling.crosstab(_read_payments(spark, data_dir), "type", "isfraud")


TYPE_BY_LABEL_SQL = """
WITH labelled AS (SELECT type, isfraud FROM ledger WHERE type IS NOT NULL AND isfraud IS NOT NULL)
SELECT type, label AS isfraud, count(*) FILTER (own_label = label) AS row_count
FROM (SELECT type, isfraud AS own_label, unnest((SELECT list(DISTINCT isfraud) FROM labelled)) AS label FROM labelled)
GROUP BY type, label
"""


def fraud_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptive statistics for confirmed fraud amounts."""
    return ledger_profile.fraud_amounts(_read_payments(spark, data_dir))


FRAUD_AMOUNTS_SQL = f"SELECT {statistics('amount')} FROM ledger WHERE isfraud = 1"


def validate_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-positive amounts, fraud by type, fraud amount statistics and legacy flag counts in one table."""
    return ledger_profile.validate_business(_read_payments(spark, data_dir))


VALIDATE_BUSINESS_SQL = f"""
SELECT measure, '' AS type, '' AS item, CAST(value AS DOUBLE) AS value
    FROM ({IMPOSSIBLE_AMOUNTS_SQL}) UNPIVOT (value FOR measure IN (negative_amounts, zero_amounts))
UNION ALL SELECT 'type_by_label', type, CAST(isfraud AS TEXT), row_count FROM ({TYPE_BY_LABEL_SQL})
UNION ALL SELECT 'fraud_amount', '', item, value
    FROM ({FRAUD_AMOUNTS_SQL}) UNPIVOT INCLUDE NULLS (value FOR item IN ({_STATISTIC_COLUMNS}))
UNION ALL SELECT 'flag_count', '', item, value_count FROM ({VALUE_COUNTS_SQL}) WHERE column_name = 'isflaggedfraud'
"""


def money_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact statistics for the amount and balance columns, grouped by fraud label."""
    return ledger_profile.summarize_amounts_by_label(_read_payments(spark, data_dir))


MONEY_BY_LABEL_SQL = " UNION ALL ".join(
    f"SELECT isfraud, '{name}' AS column_name, {statistics(name)} FROM ledger WHERE isfraud IS NOT NULL GROUP BY 1"
    for name in ledger_profile.MONEY_COLUMNS
)


def approximate_money_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the amount and balance columns by fraud label in a single scan."""
    return sketches.approximate_quartiles(
        _read_payments(spark, data_dir), ledger_profile.MONEY_COLUMNS, by=["isfraud"]
    )


def fraud_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of rows labelled as fraud for each payment type."""
    return ledger_profile.compute_fraud_rate_by_type(_read_payments(spark, data_dir))


FRAUD_RATE_BY_TYPE_SQL = f"""
SELECT type, {rounded_division_sql("100 * sum(isfraud)", "count(isfraud)", 14, 2, half_even=True)} AS fraud_rate
FROM ledger WHERE type IS NOT NULL GROUP BY type
"""


def compare_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fraudulent and legitimate payments by amount, balances and type in one table."""
    return ledger_profile.compare_labels(_read_payments(spark, data_dir))


COMPARE_LABELS_SQL = f"""
SELECT CAST(isfraud AS TEXT) AS group_value, column_name, measure, value
    FROM ({MONEY_BY_LABEL_SQL}) UNPIVOT INCLUDE NULLS (value FOR measure IN ({_STATISTIC_COLUMNS}))
UNION ALL SELECT type, 'isfraud', 'fraud_rate', fraud_rate FROM ({FRAUD_RATE_BY_TYPE_SQL})
"""
