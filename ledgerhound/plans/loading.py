"""Load the fact table and build the rest of the warehouse from it.

Each table is overwritten atomically and records the fact table version it was built from, so an
interrupted build is safe to rerun.
"""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerhound import schemas
from ledgerhound.operators import cases, facts, quality, scoring, summaries
from ledgerhound.parallel import run_together
from ledgerhound.plans.ledger_files import read_ledger
from ledgerhound.sources.csv_files import read_csv
from ledgerhound.sources.literals import create_literal_df
from ledgerhound.sources.table import Marks
from ledgerhound.warehouse import FACT_TABLE, StoredWarehouse

log = logging.getLogger(__name__)

# Table metadata key for the fact table version that a derived table was built from.
FACT_VERSION_KEY = "fact_version"
# Fact table metadata key set when a batch job adds payments that are not tracked in any streaming state.
BATCH_WRITTEN_KEY = "batch_written"


class LoadReport(NamedTuple):
    loaded: int
    rejected: int


def load_fact(
    warehouse: StoredWarehouse,
    scored: DataFrame,
    marks: Marks | None = None,
    trusted: bool = True,
) -> LoadReport:
    """Overwrite the fact table with the valid rows of a scored ledger, and quarantine the rest.

    Rows that come directly from `scoring.score` are `trusted`. For untrusted input, derived columns
    are also checked for nulls, and a duplicate id raises an error and leaves the fact table unchanged.
    """
    required_columns = schemas.PAYMENT_COLUMNS if trusted else schemas.SCORED.names
    loaded, rejected = run_together(
        warehouse.spark,
        [
            partial(
                warehouse.fact_table.replace,
                facts.to_fact(scored, required_columns),
                marks,
                check_key=not trusted,
            ),
            partial(
                warehouse.rejected_payments.replace,
                facts.get_rejected_rows(scored, required_columns).hint("rebalance"),
                marks,
            ),
        ],
    )
    log.info(
        "Loaded %d payments and quarantined %d",
        loaded.rows_written,
        rejected.rows_written,
    )
    return LoadReport(loaded.rows_written, rejected.rows_written)


def load_scored_csv(
    warehouse: StoredWarehouse,
    path: str,
    marks: Marks | None = None,
    balance_audit: bool = False,
) -> LoadReport:
    """Load the CSV output of a scoring run that used either the standard or the balance-audit rules."""
    if balance_audit:
        scored = scoring.to_standard_schema(
            read_csv(warehouse.spark, path, schemas.AUDIT_SCORED)
        )
    else:
        scored = read_csv(warehouse.spark, path, schemas.SCORED)
    return load_fact(warehouse, scored, marks, trusted=False)


def store_types(warehouse: StoredWarehouse, existing: DataFrame | None = None) -> None:
    """Add the standard types to the type dimension. If given, `existing` replaces the stored rows."""
    warehouse.type_table.replace(
        facts.with_standard_types(warehouse.types if existing is None else existing)
    )


def store_customers(
    warehouse: StoredWarehouse, fact: DataFrame, marks: Marks | None = None
) -> None:
    warehouse.customer_table.replace(
        summaries.with_customer_metrics(summaries.aggregate_sender_totals(fact)), marks
    )


def build_cases_with_edits(warehouse: StoredWarehouse, fact: DataFrame) -> DataFrame:
    """Build cases for the given payments and apply all edits from the warehouse's edit log."""
    return cases.apply_edits(cases.open_cases(fact), warehouse.edit_log.read())


def store_cases(
    warehouse: StoredWarehouse, fact: DataFrame, marks: Marks | None = None
) -> None:
    """Rebuild the case table, preserving analyst edits."""
    warehouse.case_table.replace(build_cases_with_edits(warehouse, fact), marks)


def write_daily_summary(
    warehouse: StoredWarehouse, fact: DataFrame, marks: Marks | None = None
) -> None:
    warehouse.daily_table.replace(summaries.build_daily_summary(fact), marks)


def write_hourly_summary(
    warehouse: StoredWarehouse, fact: DataFrame, marks: Marks | None = None
) -> None:
    warehouse.hourly_table.replace(summaries.build_hourly_summary(fact), marks)


def rebuild_stale_periods(
    warehouse: StoredWarehouse, fact: DataFrame, marks: Marks
) -> None:
    """Rebuild the daily and hourly summaries if their metadata differs from `marks`.

    Both roll up the same persisted totals, so they share a single scan of the fact table.
    """
    totals_table = warehouse.hour_totals
    if totals_table.version().marks != marks:
        totals_table.replace(summaries.hour_totals(fact), marks)
    for table, summarize in (
        (warehouse.daily_table, summaries.days_of),
        (warehouse.hourly_table, summaries.hours_of),
    ):
        if table.version().marks != marks:
            table.replace(summarize(totals_table.read()), marks)


def rebuild_stale_tables(warehouse: StoredWarehouse) -> None:
    """Rebuild each derived table that was not built from the current fact table version."""
    fact = warehouse.fact
    marks = {FACT_VERSION_KEY: warehouse.fact_table.version().number}
    builders = [
        (warehouse.customer_table, store_customers),
        (warehouse.case_table, store_cases),
    ]
    stale_builders = [
        builder for table, builder in builders if table.version().marks != marks
    ]
    jobs = [
        partial(builder, warehouse, fact, marks)
        for builder in (rebuild_stale_periods, *stale_builders)
    ]
    run_together(warehouse.spark, [*jobs, partial(store_types, warehouse)])


def publish_and_count(warehouse: StoredWarehouse) -> DataFrame:
    """Register the tables and views for SQL and return their row counts. An empty fact table fails its check."""
    counts = quality.check_row_counts(warehouse.publish(), must_have_rows=[FACT_TABLE])
    collected_counts = counts.collect()
    for relation, row_count, passed in collected_counts:
        log.log(
            logging.INFO if passed else logging.ERROR,
            "%s has %d rows",
            relation,
            row_count,
        )
    return create_literal_df(warehouse.spark, counts.schema, collected_counts)


def build_warehouse(spark: SparkSession, ledger_path: str, location: str) -> DataFrame:
    """Score a ledger, build the whole warehouse from it at `location`, and return its row counts."""
    warehouse = StoredWarehouse(spark, location)
    load_fact(
        warehouse,
        scoring.score(read_ledger(spark, ledger_path, warehouse.rejected_lines.path)),
    )
    rebuild_stale_tables(warehouse)
    return publish_and_count(warehouse)
