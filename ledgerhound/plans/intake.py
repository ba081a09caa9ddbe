"""Resumable ingestion pipeline from raw CSV files to the analysts' case queue.

Files arrive in batches (deliveries). Each batch is parsed once and continues the previous batch's
row numbering, so transaction ids and the analyst decisions keyed on them stay stable as data arrives.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from ledgerhound import schemas
from ledgerhound.operators import facts, scoring
from ledgerhound.plans import ledger_files, loading
from ledgerhound.plans.ledger_files import ParsedLines
from ledgerhound.reports import investigation
from ledgerhound.sources import files
from ledgerhound.sources.csv_files import read_csv, write_csv
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.table import StoredTable
from ledgerhound.warehouse import StoredWarehouse

log = logging.getLogger(__name__)

# Table metadata key for the id of the last batch written to the table.
BATCH_ID_KEY = "delivery"


def ingest_files(spark: SparkSession, input_path: str, location: str) -> DataFrame:
    """Ingest a directory's new CSV files, with headers, into the warehouse at `location` and return the case queue.

    The new files found in a run form one batch, ordered by path. Ingested files may be deleted, but
    the run fails if one's size or modification time has changed: corrections must go through the feed.
    """
    warehouse = StoredWarehouse(spark, location)
    new_files = _find_new_files(warehouse, input_path)
    delivery = _get_last_batch_id(warehouse.delivered_files)
    if delivery:
        _ingest_batch(warehouse, delivery, partial(_parse_batch, warehouse, delivery))
    if not new_files.isEmpty():
        delivery += 1
        warehouse.delivered_files.append(
            new_files.withColumn(BATCH_ID_KEY, lit(delivery)), {BATCH_ID_KEY: delivery}
        )
        _ingest_batch(warehouse, delivery, partial(_parse_batch, warehouse, delivery))
    return _build_case_queue(warehouse)


def ingest_lines(
    lines: DataFrame, warehouse: StoredWarehouse, delivery: int = 1
) -> DataFrame:
    """Ingest raw lines that have `file_no` and `position` columns, and return the case queue.

    `delivery` is the batch id, starting at 1. A batch that was already ingested is skipped.
    """
    _ingest_batch(warehouse, delivery, partial(ledger_files.parse_lines, lines))
    return _build_case_queue(warehouse)


def _get_last_batch_id(table: StoredTable) -> int:
    return table.version().marks.get(BATCH_ID_KEY, 0)


def _find_new_files(warehouse: StoredWarehouse, input_path: str) -> DataFrame:
    known_files = warehouse.delivered_files.read().select(
        "file_path", col("state").alias("known_state")
    )
    listed_files = files.list_data_files(warehouse.spark, input_path).join(
        known_files, "file_path", "left"
    )
    first_changed_path = F.min(
        when(col("state") != col("known_state"), col("file_path"))
    )
    staged = materialize(listed_files, "files", changed=first_changed_path)
    if staged.figures["changed"]:
        raise ValueError(
            f"{staged.figures['changed']} has changed since it was taken in"
        )
    return staged.rows.filter(isnull("known_state"))


def _parse_batch(warehouse: StoredWarehouse, delivery: int) -> ParsedLines:
    known_files = warehouse.delivered_files.read()
    paths = [
        row.file_path
        for row in known_files.filter(col(BATCH_ID_KEY) == delivery)
        .select("file_path")
        .collect()
    ]
    file_offset = known_files.filter(col(BATCH_ID_KEY) < delivery).count()
    return ledger_files.parse_files(warehouse.spark, paths, file_offset)


def _ingest_batch(
    warehouse: StoredWarehouse, delivery: int, parse: Callable[[], ParsedLines]
) -> None:
    """Score and load one batch. Each stage records its completion and is skipped on a rerun."""
    spark = warehouse.spark

    def get_scored_path(batch_id: int) -> str:
        return f"{warehouse.location}/scored_ledger/{batch_id}"

    def get_last_txn_no_path(batch_id: int) -> str:
        return f"{get_scored_path(batch_id)}/_last_txn_no"

    if files.exists(spark, get_last_txn_no_path(delivery)):
        log.info("Delivery %d is already scored", delivery)
    else:
        row_offset = (
            int(files.read_text(spark, get_last_txn_no_path(delivery - 1)))
            if delivery > 1
            else 0
        )
        parsed = parse()
        _write_batch_if_absent(warehouse.rejected_lines, parsed.unreadable(), delivery)
        write_csv(scoring.score(parsed.ledger(row_offset)), get_scored_path(delivery))
        files.create_text(
            spark,
            get_last_txn_no_path(delivery),
            str(row_offset + parsed.readable_count),
        )

    scored = read_csv(spark, get_scored_path(delivery), schemas.SCORED)
    required_columns = schemas.SCORED.names
    _write_batch_if_absent(
        warehouse.fact_table,
        facts.to_fact(scored, required_columns),
        delivery,
        check_key=delivery > 1,
    )
    _write_batch_if_absent(
        warehouse.rejected_payments,
        facts.get_rejected_rows(scored, required_columns).hint("rebalance"),
        delivery,
    )


def _write_batch_if_absent(
    table: StoredTable, df: DataFrame, delivery: int, check_key: bool = False
) -> None:
    """Append a batch unless the table already has it. The first batch overwrites any existing data."""
    last_batch_id = _get_last_batch_id(table)
    if last_batch_id < delivery - 1:
        raise RuntimeError(
            f"{table.path} no longer holds the earlier deliveries; another job must have replaced it"
        )
    if last_batch_id < delivery:
        write = table.append if last_batch_id else table.replace
        write(df, {BATCH_ID_KEY: delivery, loading.BATCH_WRITTEN_KEY: True}, check_key)


def _build_case_queue(warehouse: StoredWarehouse) -> DataFrame:
    loading.rebuild_stale_tables(warehouse)
    loading.publish_and_count(warehouse)
    return investigation.queue(warehouse.cases, warehouse.customers)
