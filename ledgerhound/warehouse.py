"""The warehouse: six tables and seven views, either stored or derived on the fly.

Reports use the `Warehouse` interface and work with either implementation. `StoredWarehouse` reads
precomputed summaries and prunes fact table partitions by day; `DerivedWarehouse` needs no build step
and scans the ledger on every query.
"""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledgerhound import schemas
from ledgerhound.functions.features import is_in_day_range
from ledgerhound.operators import cases, facts, scoring, summaries, views
from ledgerhound.sources import catalog, files
from ledgerhound.sources.inputs import read_input
from ledgerhound.sources.scratch import Materialized, new_scratch_path
from ledgerhound.sources.table import StoredTable

TYPE_TABLE = "dim_transaction_type"
FACT_TABLE = "fact_transactions"
CUSTOMER_TABLE = "customer_summary"
CASE_TABLE = "fraud_investigation"
DAILY_TABLE = "daily_fraud_summary"
HOURLY_TABLE = "hourly_fraud_summary"
# Public schemas exposed to readers. Stored tables may have extra internal columns used for updates.
TABLE_SCHEMAS = {
    TYPE_TABLE: schemas.TRANSACTION_TYPES,
    FACT_TABLE: schemas.FACT,
    CUSTOMER_TABLE: schemas.CUSTOMERS,
    CASE_TABLE: schemas.CASES,
    DAILY_TABLE: schemas.DAILY,
    HOURLY_TABLE: schemas.HOURLY,
}
RELATION_NAMES = (*TABLE_SCHEMAS, *views.CATALOG_VIEWS)


class Warehouse:
    """Base class exposing the six tables as DataFrames with the schemas in `ledgerhound.schemas`."""

    types: DataFrame
    fact: DataFrame
    customers: DataFrame
    cases: DataFrame
    daily: DataFrame
    hourly: DataFrame

    def fact_of_days(self, first_day: int, last_day: int) -> DataFrame:
        """Return the payments in an inclusive day range without scanning other days."""
        return self.fact.filter(col("day").between(first_day, last_day))

    def daily_of_days(self, first_day: int, last_day: int) -> DataFrame:
        """Return the daily summary for an inclusive day range."""
        return self.daily.filter(col("day").between(first_day, last_day))

    def customers_among(self, customer_keys: Materialized) -> DataFrame:
        """Return the customer summary rows whose `customer_id` is in `customer_keys`."""
        return self.customers.join(
            customer_keys.keys_for_join("customer_id"), "customer_id", "left_semi"
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables, keyed by SQL name."""
        return {
            TYPE_TABLE: self.types,
            FACT_TABLE: self.fact,
            CUSTOMER_TABLE: self.customers,
            CASE_TABLE: self.cases,
            DAILY_TABLE: self.daily,
            HOURLY_TABLE: self.hourly,
        }

    def relations(self) -> dict[str, DataFrame]:
        """Return the tables and views, keyed by SQL name."""
        tables = self.tables()
        fact_df = tables[FACT_TABLE]
        customers_df = tables[CUSTOMER_TABLE]
        return tables | {
            "vw_high_risk_transactions": views.high_risk_transactions(fact_df),
            "vw_high_risk_customers": views.high_risk_customers(customers_df),
            "vw_daily_fraud": views.daily_fraud(tables[DAILY_TABLE]),
            "vw_hourly_fraud": views.hourly_fraud(tables[HOURLY_TABLE]),
            "vw_cashout_fraud": views.cash_out_fraud(fact_df),
            "vw_transfer_fraud": views.transfer_fraud(fact_df),
            "vw_priority_cases": views.priority_cases(tables[CASE_TABLE], customers_df),
        }

    def publish(self) -> dict[str, DataFrame]:
        """Register current snapshots of all relations as temporary views in this session, and return them."""
        relations = self.relations()
        for name, df in relations.items():
            df.createOrReplaceTempView(name)
        return relations


class DerivedWarehouse(Warehouse):
    """A warehouse backed by lazy queries over a directory of input tables. No data is stored or cached."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _input(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    @property
    def types(self) -> DataFrame:
        return facts.with_standard_types(self._input("transaction_types"))

    @cached_property
    def fact(self) -> DataFrame:
        return facts.to_fact(scoring.score(self._input("ledger")))

    @property
    def customers(self) -> DataFrame:
        return summaries.customer_summary(self.fact)

    @property
    def cases(self) -> DataFrame:
        edits_df = cases.to_edits(self._input("case_updates"))
        return cases.apply_edits(cases.open_cases(self.fact), edits_df).select(
            schemas.CASES.names
        )

    @property
    def daily(self) -> DataFrame:
        return summaries.build_daily_summary(self.fact)

    @property
    def hourly(self) -> DataFrame:
        return summaries.build_hourly_summary(self.fact)

    def fact_of_days(self, first_day: int, last_day: int) -> DataFrame:
        return facts.to_fact(
            scoring.score(
                self._input("ledger").filter(is_in_day_range(first_day, last_day))
            )
        )

    def daily_of_days(self, first_day: int, last_day: int) -> DataFrame:
        return summaries.build_daily_summary(self.fact_of_days(first_day, last_day))

    def customers_among(self, customer_keys: Materialized) -> DataFrame:
        # Without a broadcast join, filtering before aggregating would shuffle every payment and skew on hot senders.
        if not customer_keys.is_small:
            return super().customers_among(customer_keys)
        senders_df = customer_keys.keys_for_join("customer_id").toDF("sender_account")
        return summaries.customer_summary(
            self.fact.join(senders_df, "sender_account", "left_semi")
        )


class StoredWarehouse(Warehouse):
    """A warehouse backed by Parquet tables under one location. A table not yet written reads as empty."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.type_table = self._table(TYPE_TABLE, schemas.TRANSACTION_TYPES)
        self.fact_table = self._table(
            FACT_TABLE,
            schemas.FACT,
            partition_by="day",
            sort_by=("is_fraud", "risk_score"),
        )
        self.customer_table = self._table(CUSTOMER_TABLE, schemas.STORED_CUSTOMERS)
        self.case_table = self._table(
            CASE_TABLE, schemas.STORED_CASES, partition_by="day"
        )
        self.daily_table = self._table(DAILY_TABLE, schemas.DAILY)
        self.hourly_table = self._table(HOURLY_TABLE, schemas.HOURLY)
        self.hour_totals = self._table("hour_totals", schemas.HOUR_TOTALS)
        self.edit_log = self._table("case_edits", schemas.CASE_EDITS)
        self.delivered_files = self._table("delivered_files", schemas.DELIVERED_FILES)
        self.rejected_payments = self._table(
            "quarantine/payments", schemas.REJECTED_PAYMENTS
        )
        self.rejected_lines = self._table("quarantine/lines", schemas.REJECTED_LINES)
        self.live_alerts = self._table("live/alerts", schemas.ALERTS)
        self.live_daily = self._table("live/daily_fraud_summary", schemas.DAILY)
        self.live_mule_accounts = self._table(
            "live/mule_accounts", schemas.MULE_ACCOUNTS
        )

    def _table(self, name: str, schema: StructType, **layout) -> StoredTable:
        after_write = partial(self._republish, name) if name in TABLE_SCHEMAS else None
        return StoredTable(
            self.spark,
            f"{self.location}/{name}",
            schema,
            after_write=after_write,
            **layout,
        )

    def publish_as(self, database: str) -> None:
        """Register the six tables and seven views in a Spark catalog database, visible to all sessions.

        The database name is persisted, so every later write to a table refreshes its catalog entry. With
        a metastore the entries outlive the application; without one, each application must publish again.
        """
        catalog.create_database(
            self.spark, database, f"{self.location}/catalog/{database}"
        )
        if not files.exists(
            self.spark, marker := f"{self.location}/_published/{database}"
        ):
            files.create_text(self.spark, marker, database)
        for table in self.stored_tables():
            if table.after_write:
                table.after_write(table)
        for name, statement in views.CATALOG_VIEWS.items():
            catalog.create_or_alter_view(
                self.spark, database, name, statement.format(database=f"`{database}`")
            )

    def _republish(self, name: str, table: StoredTable) -> None:
        for database in filter(
            str.isidentifier,
            files.list_names(self.spark, f"{self.location}/_published"),
        ):
            if self.spark.catalog.databaseExists(database):
                catalog.create_or_alter_view(
                    self.spark,
                    database,
                    name,
                    catalog.build_select_statement(table, TABLE_SCHEMAS[name]),
                )

    def operational_relations(self) -> dict[str, DataFrame]:
        """Return the edit log, quarantine tables and streaming outputs, keyed by SQL name."""
        return {
            "case_edits": self.edit_log.read(),
            "rejected_payments": self.rejected_payments.read(),
            "rejected_lines": self.rejected_lines.read(),
            "live_alerts": self.live_alerts.read(),
            "live_daily_fraud_summary": self.live_daily.read(),
            "live_mule_accounts": views.get_latest_watch_list_entries(
                self.live_mule_accounts.read()
            ),
        }

    def stored_tables(self) -> list[StoredTable]:
        return [
            table for table in vars(self).values() if isinstance(table, StoredTable)
        ]

    @property
    def types(self) -> DataFrame:
        return self.type_table.read()

    @property
    def fact(self) -> DataFrame:
        return self.fact_table.read()

    @property
    def customers(self) -> DataFrame:
        return self.customer_table.read().select(schemas.CUSTOMERS.names)

    @property
    def cases(self) -> DataFrame:
        return self.case_table.read().select(schemas.CASES.names)

    @property
    def daily(self) -> DataFrame:
        return self.daily_table.read()

    @property
    def hourly(self) -> DataFrame:
        return self.hourly_table.read()


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open the stored warehouse at `location` if one exists; otherwise derive one from the input tables there."""
    if files.exists(spark, f"{location}/{FACT_TABLE}"):
        return StoredWarehouse(spark, location)
    return DerivedWarehouse(spark, location)


def scratch_warehouse(spark: SparkSession) -> StoredWarehouse:
    """Create an empty temporary warehouse that lasts until the application ends."""
    return StoredWarehouse(spark, new_scratch_path(spark, "warehouse"))
