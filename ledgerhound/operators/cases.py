"""Investigation cases and the analysts' edits to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from ledgerhound import schemas
from ledgerhound.functions.features import transaction_id
from ledgerhound.functions.risk import is_suspect

# The status in which every case starts.
PENDING = "Pending Review"
# The statuses with which an analyst decides a case.
DECISIONS = ("Approved", "Flagged")


def is_pending() -> Column:
    return col("investigation_status") == PENDING


def open_cases(fact: DataFrame) -> DataFrame:
    """A pending, unedited case for every confirmed or suspected fraud.

    Besides the published columns, a case carries its payment's `day` and the `update_seq` of the
    edit it shows.
    """
    no_text = lit(None).cast("string")
    opened = fact.filter(is_suspect()).withColumns(
        {
            "customer_id": col("sender_account"),
            "receiver_id": col("receiver_account"),
            "transaction_type": col("type"),
            "investigation_status": lit(PENDING),
            "analyst_notes": no_text,
            "recommendation": no_text,
            "update_seq": lit(None).cast("long"),
        }
    )
    return opened.select(schemas.STORED_CASES.names)


def to_edits(case_updates: DataFrame) -> DataFrame:
    """The analysts' log, keyed by transaction id as the cases are."""
    return case_updates.withColumn("transaction_id", transaction_id()).select(
        schemas.CASE_EDITS.names
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """The edit with the highest `update_seq` of each case.

    Edits with the same number are copies, so the fields may be picked one by one. A query that
    needs only the status then never reads the long notes.
    """
    fields = [
        max_by(name, "update_seq").alias(name) for name in schemas.ANALYST_FIELDS.names
    ]
    return edits.groupBy("transaction_id").agg(
        F.max("update_seq").alias("update_seq"), *fields
    )


def apply_edits(cases: DataFrame, edits: DataFrame) -> DataFrame:
    """Give each case the status, notes and recommendation of its latest edit, nulls included.

    An edit no newer than the one a case shows is ignored, as is an edit of no case. Edits may
    therefore be applied repeatedly and in any order.
    """
    joined = cases.alias("current").join(
        get_latest_edits(edits).alias("edit"), "transaction_id", "left"
    )
    offered = col("edit.update_seq")
    newer = coalesce(offered > col("current.update_seq"), offered.isNotNull())

    def merged(name: str) -> Column:
        return (
            when(newer, col(f"edit.{name}"))
            .otherwise(col(f"current.{name}"))
            .alias(name)
        )

    editable = {"update_seq", *schemas.ANALYST_FIELDS.names}
    return joined.select(
        *(merged(name) if name in editable else name for name in cases.columns)
    )
