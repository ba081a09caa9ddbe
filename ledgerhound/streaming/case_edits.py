"""Streaming job that applies analysts' case edits."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerhound.plans.updates import merge_case_edits
from ledgerhound.streaming.runner import start
from ledgerhound.warehouse import StoredWarehouse


def apply_case_edits(
    case_updates: DataFrame, warehouse: StoredWarehouse, every: str | None = None
) -> StreamingQuery:
    """Merge edits into the case table as they arrive.

    Each case stores the sequence number of its latest edit, so the query is stateless: stale or
    duplicate edits are ignored regardless of which micro-batch they arrive in.
    """
    return start(
        case_updates,
        warehouse.case_table,
        lambda df, _: merge_case_edits(warehouse, df),
        every=every,
    )
