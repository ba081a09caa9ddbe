"""Risk scoring for raw ledgers. Every step is a projection, so scoring never shuffles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerhound import schemas
from ledgerhound.functions import features, risk


def conform_payments(ledger_df: DataFrame) -> DataFrame:
    """Lowercase an external ledger's column names and cast its columns to the payment schema.

    Values that cannot be cast, such as an infinite amount, become null.
    """
    ledger_df = ledger_df.toDF(*(name.lower() for name in ledger_df.columns))
    missing_columns = [
        name for name in schemas.PAYMENT_COLUMNS if name not in ledger_df.columns
    ]
    if missing_columns:
        raise ValueError(f"The ledger lacks the columns {', '.join(missing_columns)}")
    fields_to_cast = [
        field
        for field in schemas.PAYMENT
        if ledger_df.schema[field.name].dataType != field.dataType
    ]
    return ledger_df.withColumns(
        {
            field.name: col(field.name).try_cast(field.dataType)
            for field in fields_to_cast
        }
    )


def with_hour_and_day(ledger_df: DataFrame, first_step: int = 1) -> DataFrame:
    """Add `hour` and `day`, with day 1 starting at step `first_step`."""
    return ledger_df.withColumns(
        {
            "hour": features.hour_of_day(first_step),
            "day": features.day_number(first_step),
        }
    )


def ensure_transaction_id(ledger_df: DataFrame) -> DataFrame:
    """Keep the existing `transaction_id`, or derive a zero-based one from `txn_no`."""
    if "transaction_id" in (name.lower() for name in ledger_df.columns):
        return ledger_df
    return ledger_df.withColumn("transaction_id", features.zero_based_transaction_id())


def with_risk_score(features_df: DataFrame, rules: Sequence[risk.Rule]) -> DataFrame:
    """Add `risk_score` and `priority`. The input must have the columns that the rules reference."""
    return features_df.withColumn("risk_score", risk.risk_score(rules)).withColumn(
        "priority", risk.priority()
    )


def score(
    ledger_df: DataFrame,
    rules: Sequence[risk.Rule] = risk.STANDARD_RULES,
    size_thresholds: features.SizeBandThresholds = features.SizeBandThresholds(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score every ledger row, including invalid ones. Extra columns are dropped unless listed in `keep`."""
    features_df = with_hour_and_day(ledger_df).withColumns(
        {
            "transaction_id": features.transaction_id(),
            "transaction_size": features.size_band(size_thresholds),
            "transaction_risk": features.type_risk(),
            "balance_change": features.balance_change(),
            "account_drained": features.account_drained(),
        }
    )
    return with_risk_score(features_df, rules).select(*schemas.SCORED.names, *keep)


def score_with_balance_audit(
    ledger_df: DataFrame,
    rules: Sequence[risk.Rule] = risk.BALANCE_AUDIT_RULES,
    size_thresholds: features.SizeBandThresholds = features.SizeBandThresholds(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score every ledger row using rules that also penalise balances inconsistent with the amount."""
    features_df = with_hour_and_day(ensure_transaction_id(ledger_df)).withColumns(
        {
            "transaction_size": features.size_band(size_thresholds),
            "transaction_risk": features.tiered_type_risk(),
            "orig_balance_error": features.balance_discrepancy().try_cast(
                schemas.MONEY
            ),
            "balance_inconsistency_flag": features.balance_inconsistent().cast("int"),
            "account_drained": features.account_drained(),
        }
    )
    scored_df = with_risk_score(features_df, rules).withColumn(
        "account_drained", col("account_drained").cast("int")
    )
    return scored_df.select(*schemas.AUDIT_SCORED.names, *keep)


def to_standard_schema(audited_df: DataFrame) -> DataFrame:
    """Convert balance audit output to the standard scored schema so it can be loaded the same way."""
    derived_columns = {
        "balance_change": features.balance_change(),
        "account_drained": col("account_drained") == 1,
    }
    return audited_df.withColumns(derived_columns).select(schemas.SCORED.names)
