"""Schema definitions for all input files and stored tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
MONEY = DecimalType(15, 2)
MONEY_CHANGE = DecimalType(16, 2)
MONEY_TOTAL = DecimalType(20, 2)
PERCENT = DecimalType(5, 2)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the named columns."""
    inherited_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        inherited_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Inputs. `step` is a 1-based hour index; both spellings of "orig" come from the source file format.

PAYMENT = schema(
    step=INT,
    type=TEXT,
    amount=MONEY,
    nameorig=TEXT,
    oldbalanceorg=MONEY,
    newbalanceorig=MONEY,
    namedest=TEXT,
    oldbalancedest=MONEY,
    newbalancedest=MONEY,
    isfraud=INT,
    isflaggedfraud=INT,
)
PAYMENT_COLUMNS = tuple(PAYMENT.names)

LEDGER = schema(schema(txn_no=LONG), PAYMENT)
LEDGER_LINES = schema(file_no=LONG, byte_offset=LONG, line=TEXT)
PAYMENT_FEED = schema(schema(txn_no=LONG, sent_at=TimestampType()), PAYMENT)

ANALYST_FIELDS = schema(
    investigation_status=TEXT, analyst_notes=TEXT, recommendation=TEXT
)
CASE_UPDATES = schema(
    schema(txn_no=LONG, update_seq=LONG, edit_step=INT), ANALYST_FIELDS
)

BRIEF_REQUESTS = schema(
    request_id=LONG,
    requested_at=TimestampType(),
    route=TEXT,
    txn_no=LONG,
    day_no=INT,
    customer_id=TEXT,
    kpi_payload=TEXT,
)
MODEL_REPLIES = schema(
    request_id=LONG, elapsed_ms=INT, http_status=INT, reply_body=TEXT
)

# Scored ledger schemas for the standard and balance-audit rules.

DERIVED = schema(
    transaction_id=TEXT,
    hour=INT,
    day=INT,
    priority=TEXT,
    risk_score=INT,
    account_drained=FLAG,
    transaction_size=TEXT,
    transaction_risk=TEXT,
    balance_change=MONEY_CHANGE,
)
SCORED = schema(DERIVED, PAYMENT)
AUDIT_SCORED = schema(
    schema(transaction_id=TEXT),
    PAYMENT,
    hour=INT,
    day=INT,
    transaction_size=TEXT,
    transaction_risk=TEXT,
    orig_balance_error=MONEY,
    balance_inconsistency_flag=INT,
    account_drained=INT,
    risk_score=INT,
    priority=TEXT,
)

# Warehouse tables. The first column of each is its primary key.

TRANSACTION_TYPES = schema(type=TEXT, risk_level=TEXT, business_category=TEXT)
FACT = schema(
    transaction_id=TEXT,
    step=INT,
    hour=INT,
    day=INT,
    type=TEXT,
    amount=MONEY,
    transaction_size=TEXT,
    sender_account=TEXT,
    receiver_account=TEXT,
    oldbalanceorg=MONEY,
    newbalanceorig=MONEY,
    balance_change=MONEY,
    account_drained=FLAG,
    oldbalancedest=MONEY,
    newbalancedest=MONEY,
    is_fraud=FLAG,
    is_flagged_fraud=FLAG,
    risk_score=INT,
    priority=TEXT,
)
CUSTOMERS = schema(
    customer_id=TEXT,
    total_transactions=LONG,
    fraud_transactions=LONG,
    fraud_percentage=PERCENT,
    average_amount=MONEY,
    highest_transaction=MONEY,
    average_risk_score=INT,
    account_drained_count=LONG,
    high_risk_customer_flag=FLAG,
)
CASES = schema(
    schema(
        transaction_id=TEXT,
        customer_id=TEXT,
        receiver_id=TEXT,
        amount=MONEY,
        risk_score=INT,
        priority=TEXT,
        transaction_type=TEXT,
        account_drained=FLAG,
        is_flagged_fraud=FLAG,
    ),
    ANALYST_FIELDS,
)
DAILY = schema(
    day=INT,
    total_transactions=LONG,
    fraud_transactions=LONG,
    fraud_percentage=PERCENT,
    fraud_amount=MONEY_TOTAL,
    average_fraud_amount=MONEY,
    highest_fraud_amount=MONEY,
)
HOURLY = schema(
    hour=INT, fraud_count=LONG, fraud_amount=MONEY_TOTAL, fraud_rate=PERCENT
)

# Internal state stored alongside the published columns to allow incremental updates instead of full rebuilds.

STORED_CUSTOMERS = schema(
    CUSTOMERS, amount_total=DecimalType(25, 2), risk_score_total=LONG
)
STORED_CASES = schema(CASES, update_seq=LONG, day=INT)
HOUR_TOTALS = schema(
    day=INT,
    hour=INT,
    total_transactions=LONG,
    fraud_transactions=LONG,
    fraud_amount=MONEY_TOTAL,
    highest_fraud_amount=MONEY,
)
DELIVERED_FILES = schema(file_path=TEXT, state=TEXT, delivery=INT)
CASE_EDITS = schema(schema(transaction_id=TEXT, update_seq=LONG), ANALYST_FIELDS)

# Quarantine and streaming-only tables.

REJECTED_PAYMENTS = schema(schema(transaction_id=TEXT, reason=TEXT), PAYMENT)
REJECTED_LINES = schema(
    file_no=LONG, file_path=TEXT, position=LONG, reason=TEXT, line=TEXT
)
ALERTS = schema(
    transaction_id=TEXT,
    customer_id=TEXT,
    amount=MONEY,
    priority=TEXT,
    sender_historic_fraud_rate=PERCENT,
)
MULE_ACCOUNTS = schema(
    receiver_account=TEXT,
    distinct_victims=LONG,
    total_stolen_amount=MONEY_TOTAL,
    total_incoming_transfers=LONG,
)
