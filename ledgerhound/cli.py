"""The command line: one subcommand for each job, and `query` for the ready-made queries."""

import argparse
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerhound import schemas
from ledgerhound.narration.service import KEY_VARIABLE as SERVICE_KEY_VARIABLE
from ledgerhound.operators import profiling
from ledgerhound.plans import intake, loading, narratives, scoring_run, updates
from ledgerhound.plans.ledger_files import read_ledger
from ledgerhound.queries.catalog import all_queries
from ledgerhound.reports import ledger_profile
from ledgerhound.session import build_session
from ledgerhound.sources import files
from ledgerhound.sources.database import Database
from ledgerhound.streaming import case_edits, payments
from ledgerhound.streaming.runner import read_parquet_stream
from ledgerhound.warehouse import FACT_TABLE, StoredWarehouse, open_warehouse

Arguments = argparse.Namespace

# Secrets come from the environment, so that they show in no process list or shell history.
DATABASE_PASSWORD_VARIABLE = "LEDGERHOUND_DATABASE_PASSWORD"

PROFILES = {
    "columns": profiling.overview,
    "statistics": ledger_profile.explore,
    "business": ledger_profile.validate_business,
    "labels": ledger_profile.compare_labels,
}


def _open_warehouse(spark: SparkSession, location: str) -> StoredWarehouse:
    files.require_path(spark, f"{location}/{FACT_TABLE}")
    return StoredWarehouse(spark, location)


def _write_or_show(rows: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        rows.write.parquet(arguments.output)
    else:
        rows.show(arguments.show, truncate=False)


def _validate_counts(counts: DataFrame) -> None:
    counts.show(truncate=False)
    if not counts.filter("NOT passed").isEmpty():
        raise SystemExit("The fact table is empty")


def profile(spark: SparkSession, arguments: Arguments) -> None:
    """Take a first look at a raw CSV or Parquet ledger."""
    ledger = read_ledger(spark, arguments.ledger, arguments.quarantine)
    _write_or_show(PROFILES[arguments.kind](ledger), arguments)


def score(spark: SparkSession, arguments: Arguments) -> None:
    """Score a ledger and write it as CSV."""
    job = (
        scoring_run.audit_ledger
        if arguments.balance_audit
        else scoring_run.score_ledger
    )
    job(spark, arguments.ledger, arguments.scored, arguments.quarantine)


def load(spark: SparkSession, arguments: Arguments) -> None:
    """Build the warehouse from a scored ledger's CSV."""
    warehouse = StoredWarehouse(spark, arguments.warehouse)
    loading.load_scored_csv(
        warehouse, arguments.scored, balance_audit=arguments.balance_audit
    )
    loading.rebuild_stale_tables(warehouse)
    _validate_counts(loading.publish_and_count(warehouse))


def build(spark: SparkSession, arguments: Arguments) -> None:
    """Score a ledger and build the warehouse from it."""
    _validate_counts(
        loading.build_warehouse(spark, arguments.ledger, arguments.warehouse)
    )


def take_in(spark: SparkSession, arguments: Arguments) -> None:
    """Run the resumable chain from raw CSV files to the analysts' queue."""
    _write_or_show(
        intake.ingest_files(spark, arguments.files, arguments.warehouse), arguments
    )


def merge_feed(spark: SparkSession, arguments: Arguments) -> None:
    """Upsert new and corrected payments, and update the tables that depend on them."""
    feed = spark.read.schema(schemas.PAYMENT_FEED).parquet(arguments.feed)
    updates.apply_feed(_open_warehouse(spark, arguments.warehouse), feed)


def merge_edits(spark: SparkSession, arguments: Arguments) -> None:
    """Apply analysts' edits to the stored cases."""
    edits = spark.read.schema(schemas.CASE_UPDATES).parquet(arguments.edits)
    updates.merge_case_edits(_open_warehouse(spark, arguments.warehouse), edits)


def publish(spark: SparkSession, arguments: Arguments) -> None:
    """Publish the tables and views as a database of Spark's catalog, which later writes keep current."""
    _open_warehouse(spark, arguments.warehouse).publish_as(arguments.database)


def maintain(spark: SparkSession, arguments: Arguments) -> None:
    """Fold updates in, compact tables, rebuild stale summaries, and list folders no longer in use."""
    for folder in updates.maintain(_open_warehouse(spark, arguments.warehouse)):
        print(folder)


def copy_to_database(spark: SparkSession, arguments: Arguments) -> None:
    """Copy the six warehouse tables into a SQL database."""
    login = {
        "user": arguments.user,
        "password": os.environ.get(DATABASE_PASSWORD_VARIABLE),
    }
    options = {name: value for name, value in login.items() if value}
    database = Database(arguments.jdbc_url, options, arguments.connections)
    warehouse = _open_warehouse(spark, arguments.warehouse)
    for name, rows in (
        warehouse.relations() if arguments.views else warehouse.tables()
    ).items():
        database.replace_table(name, rows)


def stream(spark: SparkSession, arguments: Arguments) -> None:
    """Keep one table current from the Parquet files that arrive in a folder."""
    warehouse = StoredWarehouse(spark, arguments.warehouse)
    every = arguments.every
    schema = (
        schemas.CASE_UPDATES if arguments.table == "cases" else schemas.PAYMENT_FEED
    )
    arriving = read_parquet_stream(spark, arguments.folder, schema)
    match arguments.table:
        case "fact":
            running = payments.ingest(arriving, warehouse, every)
        case "alerts":
            running = payments.raise_alerts(
                arriving, warehouse.customers, warehouse.live_alerts, every
            )
        case "daily":
            running = payments.maintain_daily_summary(
                arriving, warehouse.live_daily, every
            )
        case "mules":
            running = payments.watch_mule_accounts(
                arriving, warehouse.live_mule_accounts, every
            )
        case _:
            running = case_edits.apply_case_edits(arriving, warehouse, every)
    running.awaitTermination()


def _build_narrator(arguments: Arguments) -> narratives.Narrator:
    try:
        return narratives.Narrator.of(
            arguments.service or arguments.url,
            arguments.key_header,
            tasks=arguments.tasks,
        )
    except ValueError as error:
        raise SystemExit(str(error)) from error


def narrate(spark: SparkSession, arguments: Arguments) -> None:
    """Answer a table of requests with narratives from a text service."""
    narrator = _build_narrator(arguments)
    requests = spark.read.schema(schemas.BRIEF_REQUESTS).parquet(arguments.requests)
    warehouse = open_warehouse(spark, arguments.warehouse)
    _write_or_show(
        narratives.generate_narratives(requests, warehouse, narrator, arguments.store),
        arguments,
    )


def case_cards(spark: SparkSession, arguments: Arguments) -> None:
    """Have a text service write a card for every pending Critical or High case."""
    narrator = _build_narrator(arguments)
    warehouse = open_warehouse(spark, arguments.warehouse)
    _write_or_show(
        narratives.write_case_cards(warehouse, narrator, arguments.store), arguments
    )


def query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a ready-made query on a data folder or a warehouse."""
    parameters = {
        name: int(value) for name, value in (pair.split("=") for pair in arguments.set)
    }
    _write_or_show(
        all_queries()[arguments.name].run(spark, arguments.data, **parameters),
        arguments,
    )


def sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run a Spark SQL statement on the warehouse's tables, views, live tables and quarantine."""
    warehouse = open_warehouse(spark, arguments.data)
    warehouse.publish()
    if isinstance(warehouse, StoredWarehouse):
        for name, rows in warehouse.operational_relations().items():
            rows.createOrReplaceTempView(name)
    _write_or_show(spark.sql(arguments.statement), arguments)


def _build_parser() -> argparse.ArgumentParser:
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    result.add_argument(
        "--show", type=int, default=100, help="otherwise print this many rows"
    )

    raw_input = argparse.ArgumentParser(add_help=False)
    raw_input.add_argument(
        "--quarantine",
        help="where unreadable CSV lines go; without it they are an error",
    )

    rules = argparse.ArgumentParser(add_help=False)
    rules.add_argument(
        "--balance-audit",
        action="store_true",
        help="the balance-audit rules, not the standard ones",
    )

    service = argparse.ArgumentParser(add_help=False)
    source = service.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--url",
        help=f"address of a hosted model, whose key is in {SERVICE_KEY_VARIABLE}",
    )
    source.add_argument(
        "--service", metavar="MODULE:FUNCTION", help="a text service of your own"
    )
    service.add_argument(
        "--key-header", default="Authorization", help="the header that carries the key"
    )
    service.add_argument("--tasks", type=int, help="how many tasks may call at once")

    parser = argparse.ArgumentParser(
        prog="ledgerhound", description="Payment-fraud analytics on Spark"
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )

    def command(
        run, *positionals: str, options: Sequence[argparse.ArgumentParser] = ()
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=list(options)
        )
        added.set_defaults(run=run)
        for positional in positionals:
            added.add_argument(positional)
        return added

    command(profile, "ledger", options=[raw_input, result]).add_argument(
        "kind", choices=PROFILES
    )
    command(score, "ledger", "scored", options=[raw_input, rules])
    command(load, "scored", "warehouse", options=[rules])
    command(build, "ledger", "warehouse")
    command(take_in, "files", "warehouse", options=[result])
    command(merge_feed, "feed", "warehouse")
    command(merge_edits, "edits", "warehouse")
    command(publish, "warehouse", "database")
    command(maintain, "warehouse")
    copying = command(copy_to_database, "warehouse", "jdbc_url")
    copying.add_argument(
        "--user",
        help=f"the database user, whose password is in {DATABASE_PASSWORD_VARIABLE}",
    )
    copying.add_argument(
        "--views",
        action="store_true",
        help="also copy the seven views, as tables for dashboards",
    )
    copying.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="how many tasks write at once",
    )
    streaming = command(stream, "folder", "warehouse")
    streaming.add_argument(
        "table", choices=["fact", "alerts", "daily", "mules", "cases"]
    )
    streaming.add_argument(
        "--every",
        help='an interval such as "1 minute"; without it, stop once caught up',
    )
    command(narrate, "requests", "warehouse", "store", options=[service, result])
    command(case_cards, "warehouse", "store", options=[service, result])
    querying = command(query, "data", options=[result])
    querying.add_argument("name", choices=all_queries(), metavar="name")
    querying.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=NUMBER",
        help="for example day=9",
    )
    command(sql, "data", "statement", options=[result])
    return parser


def main(command_line: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(command_line)
    if arguments.run is None:
        for name, ready_made in all_queries().items():
            print(f"{name:42} {ready_made.purpose}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerhound").setLevel(logging.INFO)
    arguments.run(build_session(arguments.master), arguments)
