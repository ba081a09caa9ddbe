"""Queries that return a single feature with its input columns, for validating rules against the data.

Each query returns one row per ledger row and reads only the columns that its feature needs.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.operators import scoring
from ledgerhound.queries.plain_sql import WAREHOUSE_CTES
from ledgerhound.sources.inputs import read_input


def _select_standard_features(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return scoring.score(read_input(spark, data_dir, "ledger"), keep=["txn_no"]).select(
        "txn_no", *columns
    )


def _select_audit_features(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    audited_df = scoring.score_with_balance_audit(
        read_input(spark, data_dir, "ledger"), keep=["txn_no"]
    )
    return audited_df.select("txn_no", *columns)


def transaction_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction ID derived from each row's position in the ledger."""
    return _select_standard_features(spark, data_dir, "transaction_id")


TRANSACTION_ID_SQL = f"{WAREHOUSE_CTES} SELECT txn_no, transaction_id FROM scored"


def audit_transaction_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-based transaction ID that the balance audit assigns when the ledger has no IDs."""
    return _select_audit_features(spark, data_dir, "transaction_id")


AUDIT_TRANSACTION_ID_SQL = (
    f"{WAREHOUSE_CTES} SELECT txn_no, transaction_id FROM audited"
)


def hour_and_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hour and day from each step, with step 1 as the first hour of day 1."""
    return _select_standard_features(spark, data_dir, "step", "hour", "day")


HOUR_AND_DAY_SQL = f"{WAREHOUSE_CTES} SELECT txn_no, step, hour, day FROM scored"


def hour_and_day_from_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hour and day from each step, with step 0 as the first hour of day 1."""
    return scoring.with_hour_and_day(
        read_input(spark, data_dir, "ledger").select("txn_no", "step"), first_step=0
    )


HOUR_AND_DAY_FROM_ZERO_SQL = """
SELECT txn_no, step, (step % 24 + 24) % 24 AS hour, CAST(floor(step / 24) + 1 AS INT) AS day FROM ledger
"""


def size_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size band for each transaction amount."""
    return _select_standard_features(spark, data_dir, "amount", "transaction_size")


SIZE_BAND_SQL = f"{WAREHOUSE_CTES} SELECT txn_no, amount, transaction_size FROM scored"


def type_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each transaction as High or Low risk based on its type."""
    return _select_standard_features(spark, data_dir, "type", "transaction_risk")


TYPE_RISK_SQL = f"{WAREHOUSE_CTES} SELECT txn_no, type, transaction_risk FROM scored"


def tiered_type_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each transaction as High, Medium or Low risk based on its type."""
    return _select_audit_features(spark, data_dir, "type", "transaction_risk")


TIERED_TYPE_RISK_SQL = (
    f"{WAREHOUSE_CTES} SELECT txn_no, type, transaction_risk FROM audited"
)


def balance_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in the sender's balance for each transaction."""
    return _select_standard_features(
        spark, data_dir, "oldbalanceorg", "newbalanceorig", "balance_change"
    )


BALANCE_CHANGE_SQL = f"{WAREHOUSE_CTES} SELECT txn_no, oldbalanceorg, newbalanceorig, balance_change FROM scored"


def account_drained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions that drained the sender's account."""
    return _select_standard_features(
        spark, data_dir, "type", "oldbalanceorg", "newbalanceorig", "account_drained"
    )


ACCOUNT_DRAINED_SQL = f"{WAREHOUSE_CTES} SELECT txn_no, type, oldbalanceorg, newbalanceorig, account_drained FROM scored"


def balance_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sender's new balance with the expected balance and flag differences beyond the tolerance."""
    return _select_audit_features(
        spark,
        data_dir,
        "type",
        "amount",
        "orig_balance_error",
        "balance_inconsistency_flag",
    )


BALANCE_ERROR_SQL = f"""{WAREHOUSE_CTES}
SELECT txn_no, type, amount, orig_balance_error, balance_inconsistency_flag FROM audited
"""


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard risk score with its input features."""
    feature_columns = (
        "account_drained",
        "transaction_risk",
        "transaction_size",
        "isflaggedfraud",
    )
    return _select_standard_features(spark, data_dir, *feature_columns, "risk_score")


RISK_SCORE_SQL = f"""{WAREHOUSE_CTES}
SELECT txn_no, account_drained, transaction_risk, transaction_size, isflaggedfraud, risk_score FROM scored
"""


def audit_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance-audit risk score with its input features."""
    feature_columns = (
        "account_drained",
        "type",
        "transaction_size",
        "balance_inconsistency_flag",
        "isflaggedfraud",
    )
    return _select_audit_features(spark, data_dir, *feature_columns, "risk_score")


AUDIT_RISK_SCORE_SQL = f"""{WAREHOUSE_CTES}
SELECT txn_no, CAST(account_drained AS INT) AS account_drained, type, transaction_size, balance_inconsistency_flag,
    isflaggedfraud, risk_score
FROM audited
"""


def priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review priority derived from each transaction's standard risk score."""
    return _select_standard_features(spark, data_dir, "risk_score", "priority")


PRIORITY_SQL = f"{WAREHOUSE_CTES} SELECT txn_no, risk_score, priority FROM scored"
