"""Send briefs to a text generation service in bulk and persist the responses."""

import logging
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, isnotnull, lit, sha2

from ledgerhound.narration import briefs
from ledgerhound.narration.service import (
    NarrationResult,
    GenerationSettings,
    TextService,
    ask_in_batches,
    resolve_service,
)
from ledgerhound.schemas import INT, LONG, MONEY, TEXT, schema
from ledgerhound.sources.scratch import materialize, workspace
from ledgerhound.sources.table import StoredTable
from ledgerhound.sources.waves import in_waves
from ledgerhound.warehouse import Warehouse

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = schema(status=TEXT, narrative=TEXT, error_text=TEXT)
_CASE_SCHEMA = schema(
    transaction_id=TEXT, customer_id=TEXT, amount=MONEY, priority=TEXT, risk_score=INT
)
NARRATIVES_SCHEMA = schema(schema(request_id=LONG, route=TEXT), _OUTCOME_SCHEMA)
CASE_CARDS_SCHEMA = schema(
    schema(card_key=TEXT), _CASE_SCHEMA, schema(written_by=TEXT), _OUTCOME_SCHEMA
)

TEXT_SERVICE_CONFIG_KEY = "spark.ledgerhound.text.service"


@dataclass(frozen=True)
class Narrator:
    """A text service client with concurrency and batch size limits.

    At most `tasks` times `threads_per_task` calls are in flight, which should fit the service's
    quota; `tasks` defaults to the cluster's parallelism. Results are persisted after every batch of
    `calls_per_wave` calls, so an interruption loses at most one batch. `name` is recorded with case cards.
    """

    service: TextService
    settings: GenerationSettings = GenerationSettings()
    tasks: int | None = None
    threads_per_task: int = 4
    calls_per_wave: int = 20_000
    name: str = "unnamed"

    def __post_init__(self):
        if not callable(self.service):
            raise ValueError("No text service is configured")
        if self.calls_per_wave < 1:
            raise ValueError("A wave has at least one call")

    @classmethod
    def of(
        cls, service: str, key_header: str = "Authorization", **limits: int | None
    ) -> "Narrator":
        """Create a narrator from a URL or a `module:function` reference. Its name omits any URL credentials."""
        url = urlsplit(service)
        name = f"{url.hostname}{url.path}" if url.hostname else service
        return cls(resolve_service(service, key_header), name=name, **limits)

    def narrate(self, df: DataFrame, table: StoredTable) -> int:
        """Send the `brief` of each row not yet in `table`, and return the number of calls made.

        The table's first column is the key. Stored rows are never resent, even if their call failed.
        """
        key = table.schema.names[0]
        passthrough_columns = [
            name for name in table.schema.names if name not in NarrationResult._fields
        ]
        unprocessed = df.join(table.read().select(key), key, "left_anti")
        call_service = partial(
            ask_in_batches,
            self.service,
            self.settings,
            self.threads_per_task,
            passthrough_columns,
        )
        num_tasks = self.tasks or df.sparkSession.sparkContext.defaultParallelism
        with workspace(df.sparkSession) as stage:
            batches = in_waves(unprocessed, self.calls_per_wave, stage)
            for batch_number, batch in enumerate(batches, 1):
                table.append(
                    batch.repartition(num_tasks, key).mapInArrow(
                        call_service, table.schema
                    )
                )
                log.info(
                    "Stored wave %d of %d in %s", batch_number, len(batches), table.path
                )
        return batches.count


def get_configured_narrator(spark: SparkSession) -> Narrator | None:
    """Return a narrator for the service configured in `spark.ledgerhound.text.service`, or None if unset."""
    service = spark.conf.get(TEXT_SERVICE_CONFIG_KEY, None)
    return Narrator.of(service) if service else None


def generate_narratives(
    requests: DataFrame, warehouse: Warehouse, narrator: Narrator, output_path: str
) -> DataFrame:
    """Persist a narrative or a failure reason for every valid request."""
    table = StoredTable(requests.sparkSession, output_path, NARRATIVES_SCHEMA)
    narrator.narrate(briefs.build_valid_briefs(requests, warehouse), table)
    return table.read()


def write_case_cards(
    warehouse: Warehouse, narrator: Narrator, output_path: str
) -> DataFrame:
    """Persist a card for every pending Critical or High case, so it is ready when an analyst opens the case.

    Cards are keyed by service, transaction and brief, so a case gets a new card when its details or
    the service change. Only the current cards of cases that are still pending are returned.
    """
    card_key = sha2(concat_ws("\n", "written_by", "transaction_id", "brief"), 256)
    pending = briefs.build_case_briefs(warehouse.cases, warehouse.customers).withColumn(
        "written_by", lit(narrator.name)
    )
    staged = materialize(pending.withColumn("card_key", card_key), "pending-cases")
    table = StoredTable(pending.sparkSession, output_path, CASE_CARDS_SCHEMA)
    narrator.narrate(staged.rows, table)
    return (
        table.read().join(staged.for_join(), "card_key", "left_semi").drop("card_key")
    )


def delete_failed_calls(table: StoredTable) -> None:
    """Delete failed calls from a results table so that the next run retries them."""
    table.replace(table.read().filter(isnotnull("narrative")))
