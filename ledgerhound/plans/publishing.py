"""Build a warehouse, publish it to the Spark catalog, and update it with case edits and a feed."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.types import DecimalType

from ledgerhound.operators import cases, scoring
from ledgerhound.plans import loading, updates
from ledgerhound.schemas import LONG, TEXT, schema
from ledgerhound.sources.literals import create_literal_df
from ledgerhound.warehouse import RELATION_NAMES, StoredWarehouse

CONTROL_TOTALS_SCHEMA = schema(
    stage=TEXT,
    relation=TEXT,
    row_count=LONG,
    total_amount=DecimalType(25, 2),
    payment_count=LONG,
)


def publish_warehouse(
    ledger: DataFrame,
    case_updates: DataFrame,
    feed: DataFrame,
    location: str,
    database: str,
) -> DataFrame:
    """Build the warehouse at `location`, publish it as `database`, then apply the edits and the feed.

    Returns the control totals that a separate session reads from the catalog after the build and after
    the updates. The job is idempotent, even after an interruption: a rerun gives the same totals and
    warehouse. Edits from earlier runs are replayed along with the given ones.
    """
    spark = ledger.sparkSession
    warehouse = StoredWarehouse(spark, location)
    loading.load_fact(warehouse, scoring.score(ledger))
    marks = {loading.FACT_VERSION_KEY: warehouse.fact_table.version().number}
    warehouse.case_table.replace(cases.open_cases(warehouse.fact), marks)
    loading.rebuild_stale_tables(warehouse)
    warehouse.publish_as(database)
    initial_totals = collect_control_totals(spark.newSession(), database, "built")
    updates.merge_case_edits(warehouse, case_updates, replay=True)
    updates.apply_feed(warehouse, feed)
    return create_literal_df(
        spark,
        CONTROL_TOTALS_SCHEMA,
        initial_totals
        + collect_control_totals(spark.newSession(), database, "refreshed"),
    )


def collect_control_totals(spark: SparkSession, database: str, stage: str) -> list[Row]:
    """Return each published relation's row count, plus its total amount and payment count where applicable."""

    def sum_first_present(df: DataFrame, *candidates: str) -> Column:
        present_columns = [name for name in candidates if name in df.columns]
        return (
            coalesce(F.sum(present_columns[0]), lit(0))
            if present_columns
            else lit(None)
        )

    def compute_totals(relation: str) -> DataFrame:
        df = spark.table(f"`{database}`.`{relation}`")
        total_amount = sum_first_present(
            df, "amount", "fraud_amount", "highest_transaction"
        )
        return df.agg(
            lit(stage),
            lit(relation),
            count("*"),
            total_amount,
            sum_first_present(df, "total_transactions"),
        )

    return reduce(DataFrame.union, map(compute_totals, RELATION_NAMES)).collect()
