"""Streaming jobs over the live payment feed, which has at-least-once delivery and may contain late data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from ledgerhound.functions.risk import is_high_risk, is_suspect
from ledgerhound.functions.totals import sum_money
from ledgerhound.operators import facts, scoring, summaries, views
from ledgerhound.operators.joins import size_aware_join
from ledgerhound.plans.loading import BATCH_WRITTEN_KEY
from ledgerhound.reports.dashboard import FEED_MIN_AMOUNT
from ledgerhound.reports.investigation import MULE_MIN_SENDERS
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.table import StoredTable
from ledgerhound.streaming.deduplication import deduplicate_by_key
from ledgerhound.streaming.runner import STREAM_BATCH, append_batch_idempotently, start
from ledgerhound.warehouse import StoredWarehouse

CONDENSE_ABOVE_BATCHES = 50


def _build_fact_rows(feed: DataFrame) -> DataFrame:
    return facts.to_fact(scoring.score(feed))


def ingest(
    feed: DataFrame, warehouse: StoredWarehouse, every: str | None = None
) -> StreamingQuery:
    """Score incoming payments and append each exactly once to the fact table or the quarantine table.

    Deduplication state covers only this stream's payments, so the query fails if another job has added any.
    """

    def check_no_external_writes() -> None:
        current = warehouse.fact_table.version()
        if BATCH_WRITTEN_KEY in current.marks or (
            current.folders and STREAM_BATCH not in current.marks
        ):
            raise ValueError(
                "The stream can't know payments that were loaded or merged; merge the feed instead"
            )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        check_no_external_writes()
        scored_df = scoring.score(batch_df)
        append_batch_idempotently(
            warehouse.rejected_payments,
            facts.get_rejected_rows(scored_df).hint("rebalance"),
            batch_id,
        )
        append_batch_idempotently(
            warehouse.fact_table, facts.to_fact(scored_df), batch_id
        )

    check_no_external_writes()
    deduplicated_df = deduplicate_by_key(feed.drop("sent_at"), ["txn_no"])
    return start(deduplicated_df, warehouse.fact_table, write_batch, every=every)


def raise_alerts(
    feed: DataFrame,
    customers: DataFrame,
    alerts_table: StoredTable,
    every: str | None = None,
    min_amount: int = FEED_MIN_AMOUNT,
) -> StreamingQuery:
    """Append an alert for each High or Critical payment strictly above `min_amount`.

    Sender fraud rates are snapshotted from `customers` when the stream starts, and are null for new senders.
    """
    fraud_rate = col("fraud_percentage").alias("sender_historic_fraud_rate")
    fraud_rates = materialize(
        customers.select("customer_id", fraud_rate), "fraud-rates"
    )
    high_risk_df = (
        _build_fact_rows(feed)
        .filter(is_high_risk() & (col("amount") > min_amount))
        .select(
            "transaction_id",
            col("sender_account").alias("customer_id"),
            "amount",
            "priority",
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = size_aware_join(
            batch_df, fraud_rates, ["customer_id"], spread_by=["transaction_id"]
        )
        append_batch_idempotently(alerts_table, enriched_df.hint("rebalance"), batch_id)

    return start(
        deduplicate_by_key(high_risk_df, ["transaction_id"]),
        alerts_table,
        write_batch,
        every=every,
    )


def maintain_daily_summary(
    feed: DataFrame, daily_table: StoredTable, every: str | None = None
) -> StreamingQuery:
    """Keep the feed's daily summary up to date. Late payments count toward the day of their `step`."""
    payments_df = _build_fact_rows(feed).select(
        "transaction_id", "day", "is_fraud", "amount"
    )
    daily_df = summaries.build_daily_summary(
        deduplicate_by_key(payments_df, ["transaction_id"])
    )
    return start(
        daily_df,
        daily_table,
        lambda df, _: daily_table.replace(df.hint("rebalance")),
        "complete",
        every,
    )


def watch_mule_accounts(
    feed: DataFrame,
    watch_list: StoredTable,
    every: str | None = None,
    min_senders: int = MULE_MIN_SENDERS,
) -> StreamingQuery:
    """Maintain a watch list of accounts that received suspect payments from at least `min_senders` senders.

    Each payment is unpivoted into two rows: one keyed by transaction ID, for the totals, and one keyed
    by sender, for the distinct sender count. Deduplicating these rows per receiver avoids collecting
    an unbounded set of senders for any one receiver.

    Each micro-batch appends only the accounts it changed; read the table through
    `views.get_latest_watch_list_entries`.
    """
    suspect_df = _build_fact_rows(feed).filter(is_suspect())
    long_df = suspect_df.unpivot(
        ["receiver_account", "amount"],
        ["transaction_id", "sender_account"],
        "kind",
        "name",
    )
    is_payment = col("kind") == "transaction_id"
    receivers_df = (
        deduplicate_by_key(long_df, ["receiver_account", "kind", "name"])
        .groupBy("receiver_account")
        .agg(
            count_if(~is_payment).alias("distinct_victims"),
            sum_money(when(is_payment, col("amount"))).alias("total_stolen_amount"),
            count_if(is_payment).alias("total_incoming_transfers"),
        )
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        if (
            len(watch_list.append(batch_df.hint("rebalance")).folders)
            > CONDENSE_ABOVE_BATCHES
        ):
            watch_list.replace(views.get_latest_watch_list_entries(watch_list.read()))

    return start(
        receivers_df.filter(col("distinct_victims") >= min_senders),
        watch_list,
        write_batch,
        "update",
        every,
    )
