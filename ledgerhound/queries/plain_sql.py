"""Shared SQL fragments for the reference queries, written for readability rather than performance."""

PAYMENT_COLUMNS = """step, type, amount, nameorig, oldbalanceorg, newbalanceorig,
    namedest, oldbalancedest, newbalancedest, isfraud, isflaggedfraud"""


def rounded_division_sql(
    dividend: str, divisor: str, precision: int, scale: int, half_even: bool = False
) -> str:
    """Build SQL that divides counts or amounts with exact rounding. DuckDB's native division is inexact."""
    numerator = f"(abs(CAST(({dividend}) * 100 AS HUGEINT)) * {10**scale})"
    denominator = f"nullif(abs(CAST(({divisor}) * 100 AS HUGEINT)), 0)"
    unscaled = f"(2 * {numerator} + {denominator}) // (2 * {denominator})"
    if half_even:
        unscaled += (
            f" - CAST((2 * {numerator}) % (4 * {denominator}) = {denominator} AS INT)"
        )
    signed = (
        f"CAST(({unscaled}) * sign({dividend}) * sign({divisor}) AS DECIMAL(30, 0))"
    )
    return f"CAST({signed} * {10**-scale:.{scale}f} AS DECIMAL({precision}, {scale}))"


def percent(part: str, total: str) -> str:
    return rounded_division_sql(f"100 * ({part})", total, 5, 2)


def statistics(expr: str) -> str:
    """Build the SELECT list of the eight descriptive statistics for an expression."""
    double_expr = f"CAST({expr} AS DOUBLE)"
    return f"""count({double_expr}) AS count, avg({double_expr}) AS mean, stddev_samp({double_expr}) AS std, min({double_expr}) AS min,
        quantile_cont({double_expr}, 0.25) AS p25, quantile_cont({double_expr}, 0.5) AS p50,
        quantile_cont({double_expr}, 0.75) AS p75, max({double_expr}) AS max"""


def build_warehouse_ctes(payments_relation: str) -> str:
    """Build a WITH clause that defines `scored` and the warehouse tables over a relation of raw payments."""
    return f"""
WITH RECURSIVE featured AS (
    SELECT txn_no, {PAYMENT_COLUMNS},
        printf('TXN%08d', txn_no) AS transaction_id,
        CAST(((CAST(step AS BIGINT) - 1) % 24 + 24) % 24 AS INT) AS hour,
        CAST(floor((CAST(step AS BIGINT) - 1) / 24) + 1 AS INT) AS day,
        CASE WHEN amount >= 1500000 THEN 'Extreme' WHEN amount >= 441000 THEN 'High-Value'
             WHEN amount >= 100000 THEN 'Significant' ELSE 'Routine' END AS transaction_size,
        coalesce(type IN ('TRANSFER', 'CASH_OUT'), false) AS outgoing,
        if(outgoing, 'High', 'Low') AS transaction_risk,
        newbalanceorig - oldbalanceorg AS balance_change,
        coalesce(outgoing AND oldbalanceorg > 0 AND newbalanceorig = 0, false) AS account_drained
    FROM {payments_relation}
), scored AS (
    SELECT *,
        if(account_drained, 40, 0) + if(outgoing, 20, 0) + if(isflaggedfraud = 1, 15, 0)
            + if(amount >= 1500000, 25, if(amount >= 441000, 10, 0)) AS risk_score,
        CASE WHEN risk_score >= 80 THEN 'Critical' WHEN risk_score >= 60 THEN 'High'
             WHEN risk_score >= 40 THEN 'Medium' ELSE 'Low' END AS priority
    FROM featured
), audited AS (
    SELECT * EXCLUDE (transaction_id, transaction_risk),
        'TXN_' || (txn_no - 1) AS transaction_id,
        CASE type WHEN 'TRANSFER' THEN 'High' WHEN 'CASH_OUT' THEN 'Medium' ELSE 'Low' END AS transaction_risk,
        abs(if(outgoing, oldbalanceorg - amount, oldbalanceorg) - newbalanceorig) AS gap,
        TRY_CAST(gap AS DECIMAL(15, 2)) AS orig_balance_error,
        if(gap > 0.01, 1, 0) AS balance_inconsistency_flag,
        least(100, if(account_drained, 35, 0) + if(type = 'TRANSFER', 20, if(type = 'CASH_OUT', 10, 0))
            + if(amount >= 1500000, 25, if(amount >= 441000, 15, 0))
            + 15 * balance_inconsistency_flag + if(isflaggedfraud = 1, 20, 0)) AS risk_score,
        CASE WHEN risk_score >= 80 THEN 'Critical' WHEN risk_score >= 60 THEN 'High'
             WHEN risk_score >= 40 THEN 'Medium' ELSE 'Low' END AS priority
    FROM featured
), fact AS (
    SELECT transaction_id, step, hour, day, type, amount, transaction_size,
        nameorig AS sender_account, namedest AS receiver_account, oldbalanceorg, newbalanceorig,
        TRY_CAST(balance_change AS DECIMAL(15, 2)) AS balance_change, account_drained, oldbalancedest, newbalancedest,
        isfraud = 1 AS is_fraud, isflaggedfraud = 1 AS is_flagged_fraud, risk_score, priority
    FROM scored
    WHERE {VALID_PAYMENT_PREDICATE}
), customers AS (
    SELECT sender_account AS customer_id,
        count(*) AS total_transactions,
        count(*) FILTER (is_fraud) AS fraud_transactions,
        {percent("fraud_transactions", "total_transactions")} AS fraud_percentage,
        {rounded_division_sql("sum(amount)", "count(*)", 15, 2)} AS average_amount,
        max(amount) AS highest_transaction,
        CAST({rounded_division_sql("sum(risk_score)", "count(*)", 3, 0)} AS INT) AS average_risk_score,
        count(*) FILTER (account_drained) AS account_drained_count,
        bool_or(is_fraud) OR sum(risk_score) >= 60 * count(*) AS high_risk_customer_flag
    FROM fact GROUP BY sender_account
), last_edits AS (
    SELECT DISTINCT ON (txn_no) printf('TXN%08d', txn_no) AS transaction_id, *
    FROM case_updates ORDER BY txn_no, update_seq DESC
), cases AS (
    SELECT transaction_id, sender_account AS customer_id, receiver_account AS receiver_id, amount, risk_score,
        priority, type AS transaction_type, account_drained, is_flagged_fraud,
        if(update_seq IS NULL, 'Pending Review', investigation_status) AS investigation_status,
        analyst_notes, recommendation
    FROM fact LEFT JOIN last_edits USING (transaction_id)
    WHERE is_fraud OR risk_score >= 60
), pending AS (
    SELECT cases.*, fraud_percentage AS sender_historic_fraud_rate, account_drained_count AS sender_prior_drains
    FROM cases JOIN customers USING (customer_id)
    WHERE investigation_status = 'Pending Review'
), daily AS (
    SELECT day,
        count(*) AS total_transactions,
        count(*) FILTER (is_fraud) AS fraud_transactions,
        {percent("fraud_transactions", "total_transactions")} AS fraud_percentage,
        sum(if(is_fraud, amount, 0)) AS fraud_amount,
        {rounded_division_sql("fraud_amount", "fraud_transactions", 15, 2)} AS average_fraud_amount,
        max(if(is_fraud, amount, 0)) AS highest_fraud_amount
    FROM fact GROUP BY day
), hourly AS (
    SELECT hour, count(*) FILTER (is_fraud) AS fraud_count, sum(if(is_fraud, amount, 0)) AS fraud_amount,
        {percent("fraud_count", "count(*)")} AS fraud_rate
    FROM fact GROUP BY hour
)
"""


VALID_PAYMENT_PREDICATE = " AND ".join(
    [f"{name.strip()} IS NOT NULL" for name in PAYMENT_COLUMNS.split(",")]
    + ["type IN ('TRANSFER', 'CASH_OUT', 'CASH_IN', 'PAYMENT', 'DEBIT')"]
)

WAREHOUSE_CTES = build_warehouse_ctes("ledger")
FEED_WAREHOUSE_CTES = build_warehouse_ctes("(SELECT DISTINCT * FROM payment_feed)")
