"""Incrementally update a stored warehouse with new payments, corrections and analyst edits.

Updates are merge-on-read, so each write is proportional to the size of the change. Readers filter out
superseded rows with a join until `maintain` compacts the changes.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    desc,
    isnull,
    lit,
    row_number,
)

from ledgerhound.functions.risk import is_suspect
from ledgerhound.operators import cases, facts, scoring, summaries
from ledgerhound.operators.joins import skew_aware_join
from ledgerhound.parallel import run_together
from ledgerhound.plans import loading
from ledgerhound.plans.loading import BATCH_WRITTEN_KEY, FACT_VERSION_KEY
from ledgerhound.sources.scratch import Materialized, materialize, workspace
from ledgerhound.sources.table import StoredTable
from ledgerhound.warehouse import StoredWarehouse

log = logging.getLogger(__name__)

COMPACTION_FOLDER_THRESHOLD = 100
# Columns of a replaced payment that are needed to refresh the derived tables.
_SUPERSEDED_COLUMNS = (
    "transaction_id",
    "day",
    "sender_account",
    "amount",
    "risk_score",
    "is_fraud",
    "account_drained",
)


@dataclass(frozen=True)
class FactChange:
    """The change set of the merge that produced one `version` of the fact table.

    `fact` is the snapshot at that version, `added` holds the rows that the merge wrote, and
    `superseded` holds the previous values of the rows they replaced.
    """

    version: int
    fact: DataFrame
    added: Materialized
    superseded: Materialized

    @property
    def days(self) -> list[int]:
        return sorted({*self.added.figures["days"], *self.superseded.figures["days"]})

    @property
    def marks(self) -> dict[str, int]:
        return {FACT_VERSION_KEY: self.version}

    def follows(self, table: StoredTable) -> bool:
        """Return whether a derived table was built from the fact table version just before this change."""
        return table.version().marks.get(FACT_VERSION_KEY) == self.version - 1

    def labelled_fact(self) -> DataFrame:
        """Return the merged table with each row's `merge_action`: inserted, replaced or kept."""
        replaced = self.superseded.for_join().select(
            "transaction_id", lit("replaced").alias("merge_action")
        )
        actions = self.added.rows.select("transaction_id").join(
            replaced, "transaction_id", "left"
        )
        labelled = self.fact.join(
            actions.fillna({"merge_action": "inserted"}), "transaction_id", "left"
        )
        return labelled.fillna({"merge_action": "kept"})


def merge_feed(warehouse: StoredWarehouse, feed: DataFrame) -> FactChange:
    """Upsert the feed's valid payments into the fact table by id, and quarantine the rest.

    The merge is idempotent: applying the same feed again leaves the same rows.
    """
    latest_first = Window.partitionBy("txn_no").orderBy(desc("sent_at"))
    ranked = feed.filter(facts.is_valid_row()).withColumn(
        "delivery", row_number().over(latest_first)
    )
    upserts = facts.to_fact(scoring.score(ranked.filter(col("delivery") == 1)))
    newly_rejected = (
        facts.get_rejected_rows(scoring.score(feed))
        .distinct()
        .subtract(warehouse.rejected_payments.read())
    )
    added, _ = run_together(
        warehouse.spark,
        [
            lambda: materialize(upserts, "feed", days=collect_set("day")),
            lambda: warehouse.rejected_payments.append(newly_rejected),
        ],
    )

    matched = warehouse.fact.join(added.for_join(), "transaction_id", "left_semi")
    superseded = materialize(
        matched.select(*_SUPERSEDED_COLUMNS), "superseded", days=collect_set("day")
    )
    version = warehouse.fact_table.upsert(
        added.rows, superseded.rows, {BATCH_WRITTEN_KEY: True}
    )
    log.info(
        "Inserted %d payments and replaced %d",
        added.count - superseded.count,
        superseded.count,
    )
    return FactChange(version.number, warehouse.fact, added, superseded)


def refresh_customers(warehouse: StoredWarehouse, change: FactChange) -> None:
    """Incrementally update the senders affected by a change, with the same result as a full rebuild.

    New payments are added to the stored totals and superseded ones are subtracted. The fact table is
    queried only for senders whose largest payment was removed. A summary that missed an earlier change
    is fully rebuilt.
    """
    table = warehouse.customer_table
    if not change.follows(table):
        loading.store_customers(warehouse, change.fact, change.marks)
        return
    added_totals, removed_totals = (
        summaries.aggregate_sender_totals(payments.rows)
        for payments in (change.added, change.superseded)
    )
    has_transactions = col("total_transactions") > 0
    is_max_missing = isnull("highest_transaction")
    with workspace(warehouse.spark) as stage:
        deltas = stage(
            summaries.compute_sender_deltas(added_totals, removed_totals), "changes"
        )
        current_totals = table.read().join(
            deltas.for_join(), "customer_id", "left_semi"
        )
        affected = stage(
            summaries.apply_sender_deltas(current_totals, deltas.rows),
            "senders",
            lacking=count_if(has_transactions & is_max_missing),
        )
        totals = affected.rows.filter(has_transactions)
        if affected.figures["lacking"]:
            totals = totals.filter(~is_max_missing).unionByName(
                _with_highest_transaction(totals.filter(is_max_missing), change.fact)
            )
        table.upsert(
            summaries.with_customer_metrics(totals), affected.rows, change.marks
        )


def _with_highest_transaction(senders: DataFrame, fact: DataFrame) -> DataFrame:
    """Recompute `highest_transaction`, aggregating only the given senders' payments."""
    payments = fact.select(
        "transaction_id", col("sender_account").alias("customer_id"), "amount"
    )
    target_senders = senders.select(
        "customer_id", "total_transactions", lit(True).alias("is_wanted")
    )
    matched = skew_aware_join(
        payments, target_senders, "customer_id", "total_transactions", "transaction_id"
    ).filter("is_wanted")
    max_amounts = matched.groupBy("customer_id").agg(
        F.max("amount").alias("highest_transaction")
    )
    return senders.drop("highest_transaction").join(max_amounts, "customer_id")


def refresh_cases(warehouse: StoredWarehouse, change: FactChange) -> None:
    """Remove cases for superseded payments and open cases for new ones, preserving analyst edits."""
    if change.follows(warehouse.case_table):
        new_cases = loading.build_cases_with_edits(warehouse, change.added.rows)
        warehouse.case_table.upsert(
            new_cases, change.superseded.rows.filter(is_suspect()), change.marks
        )
    else:
        loading.store_cases(warehouse, change.fact, change.marks)


def refresh_periods(warehouse: StoredWarehouse, change: FactChange) -> None:
    """Update the daily and hourly summaries by reading only the days that changed."""
    totals_table = warehouse.hour_totals
    is_changed_day = col("day").isin(change.days)
    if change.follows(totals_table):
        recomputed = summaries.hour_totals(change.fact.filter(is_changed_day))
        totals_table.replace(
            totals_table.read().filter(~is_changed_day).unionByName(recomputed),
            change.marks,
        )
    loading.rebuild_stale_periods(warehouse, change.fact, change.marks)


def apply_feed(warehouse: StoredWarehouse, feed: DataFrame) -> FactChange:
    """Merge a feed into the fact table and refresh all derived tables."""
    change = merge_feed(warehouse, feed)
    refreshers = (refresh_customers, refresh_cases, refresh_periods)
    run_together(
        warehouse.spark, [partial(refresh, warehouse, change) for refresh in refreshers]
    )
    loading.rebuild_stale_tables(warehouse)
    return change


def merge_case_edits(
    warehouse: StoredWarehouse, case_updates: DataFrame, replay: bool = False
) -> None:
    """Apply analyst edits to the case table, writing only the affected cases.

    Edits are appended to the edit log first, so they survive a rebuild of the case table and apply to
    cases opened later. With `replay`, all previously logged edits are reapplied too.
    """
    table = warehouse.case_table
    incoming_edits = cases.to_edits(case_updates)
    if replay:
        incoming_edits = incoming_edits.unionByName(warehouse.edit_log.read())
    with workspace(warehouse.spark) as stage:
        edits = stage(cases.get_latest_edits(incoming_edits), "edits")
        warehouse.edit_log.append(edits.rows)
        matched_cases = table.read().join(
            edits.for_join(), "transaction_id", "left_semi"
        )
        version = table.upsert(cases.apply_edits(matched_cases, edits.rows), edits.rows)
    # Compact here, because `maintain` can't run while a stream is writing edits.
    if len(version.retired) > COMPACTION_FOLDER_THRESHOLD:
        table.fold_in_upserts()


def maintain(
    warehouse: StoredWarehouse, compact_above: int = COMPACTION_FOLDER_THRESHOLD
) -> list[str]:
    """Compact pending upserts and tables fragmented by many appends, then rebuild stale summaries.

    Run this only while no stream is writing. Returns the folders that no table references anymore.
    """
    for table in warehouse.stored_tables():
        version = table.version()
        if version.retired:
            table.fold_in_upserts()
        elif len(version.folders) > compact_above:
            table.compact()
    loading.rebuild_stale_tables(warehouse)
    return [
        folder
        for table in warehouse.stored_tables()
        for folder in table.unused_folders()
    ]
