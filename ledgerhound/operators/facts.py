"""The transaction type dimension and the constraints for loading scored rows into the fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, isnull, when

from ledgerhound import schemas
from ledgerhound.sources.literals import create_literal_df

# The standard payment types, each with its risk level and business category.
STANDARD_TYPE_ROWS = (
    ("TRANSFER", "High", "Outgoing Funds Transfer"),
    ("CASH_OUT", "High", "Withdrawal"),
    ("CASH_IN", "Low", "Deposit"),
    ("PAYMENT", "Low", "Merchant Payment"),
    ("DEBIT", "Low", "Direct Debit"),
)
STANDARD_TYPES = tuple(row[0] for row in STANDARD_TYPE_ROWS)

# Source expressions for fact columns whose name or type differs in the scored ledger. If a balance
# change overflows the money type, the payment is kept with a null `balance_change`.
_FACT_SOURCES = {
    "sender_account": "nameorig",
    "receiver_account": "namedest",
    "balance_change": f"try_cast(balance_change AS {schemas.MONEY.simpleString()})",
    "is_fraud": "isfraud = 1",
    "is_flagged_fraud": "isflaggedfraud = 1",
}


def with_standard_types(dimension_df: DataFrame) -> DataFrame:
    """Add any missing standard types to the dimension, leaving existing rows unchanged."""
    standard_df = create_literal_df(
        dimension_df.sparkSession, schemas.TRANSACTION_TYPES, STANDARD_TYPE_ROWS
    )
    return dimension_df.unionByName(standard_df.join(dimension_df, "type", "left_anti"))


def is_valid_row(required_columns: Sequence[str] = schemas.PAYMENT_COLUMNS) -> Column:
    """Check that all required columns are non-null and the payment type is a standard one."""
    has_required_values = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
    )
    return has_required_values & col("type").isin(*STANDARD_TYPES)


def to_fact(
    scored_df: DataFrame, required_columns: Sequence[str] = schemas.PAYMENT_COLUMNS
) -> DataFrame:
    """Return the valid rows of a scored ledger, projected to the fact table schema."""
    columns = [
        f"{_FACT_SOURCES[name]} AS {name}" if name in _FACT_SOURCES else name
        for name in schemas.FACT.names
    ]
    return scored_df.filter(is_valid_row(required_columns)).selectExpr(*columns)


def get_rejected_rows(
    scored_df: DataFrame, required_columns: Sequence[str] = schemas.PAYMENT_COLUMNS
) -> DataFrame:
    """Return the rows that `to_fact` rejects, listing all constraint violations in `reason`."""
    violations = [when(isnull(name), f"null_{name}") for name in required_columns]
    violations.append(when(~col("type").isin(*STANDARD_TYPES), "unknown_type"))
    rejected_df = scored_df.filter(~is_valid_row(required_columns))
    return rejected_df.withColumn("reason", concat_ws(",", *violations)).select(
        schemas.REJECTED_PAYMENTS.names
    )
