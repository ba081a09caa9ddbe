"""Jobs that ingest raw lines from CSV ledger files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerhound.functions.features import transaction_id
from ledgerhound.operators.parsing import is_parsed, parse_ledger_lines
from ledgerhound.operators.ranking import assign_transaction_numbers
from ledgerhound.operators.scoring import with_hour_and_day
from ledgerhound.plans.intake import ingest_lines
from ledgerhound.plans.ledger_files import parse_lines
from ledgerhound.queries.investigation import QUEUE_SELECT
from ledgerhound.queries.plain_sql import build_warehouse_ctes
from ledgerhound.schemas import PAYMENT
from ledgerhound.sources.inputs import read_input
from ledgerhound.sources.scratch import materialize, new_scratch_path
from ledgerhound.warehouse import scratch_warehouse


def _read_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "ledger_lines").withColumnRenamed(
        "byte_offset", "position"
    )


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data line as a typed payment record, or with the reason it was quarantined."""
    parse_result = parse_lines(_read_ledger_lines(spark, data_dir))
    parse_result.quarantine(new_scratch_path(spark, "quarantine"))
    return parse_result.rows.drop("file_path", "line").withColumnRenamed(
        "position", "byte_offset"
    )


_CAST_TEMPLATES = {
    "string": "{0}",
    "int": "if(regexp_full_match({0}, '[+-]?[0-9]+'), TRY_CAST({0} AS INT), NULL)",
    "decimal(15,2)": """if(regexp_full_match({0}, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?'),
        TRY_CAST({0} AS DECIMAL(15, 2)), NULL)""",
}
_COLUMN_EXPRESSIONS = {
    field.name: _CAST_TEMPLATES[field.dataType.simpleString()].format(f"texts[{index}]")
    for index, field in enumerate(PAYMENT, 1)
}

PARSED_LINES_SQL = rf"""
WITH trimmed AS (
    SELECT file_no, byte_offset, regexp_replace(line, '\r$', '') AS text FROM ledger_lines
), split AS (
    SELECT *, [nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS texts
    FROM trimmed WHERE byte_offset <> 0 AND text <> ''
), typed AS (
    SELECT *, {", ".join(f"{value} AS {name}" for name, value in _COLUMN_EXPRESSIONS.items())},
        file_no IN (SELECT file_no FROM trimmed WHERE byte_offset = 0 AND lower(text) = '{",".join(_COLUMN_EXPRESSIONS)}') AS headed
    FROM split
)
SELECT file_no, byte_offset,
    CASE WHEN NOT headed THEN 'bad_header'
        WHEN NOT regexp_full_match(text || ',', '(("([^"]|"")*"|[^,"]*),){{11}}') THEN 'bad_shape'
        WHEN list_count(texts) <> list_count([{", ".join(f"CAST({name} AS TEXT)" for name in _COLUMN_EXPRESSIONS)}])
            THEN 'bad_number'
        ELSE 'ok' END AS status,
    {", ".join(f"if(status = 'ok', {name}, NULL) AS {name}" for name in _COLUMN_EXPRESSIONS)}
FROM typed
"""

_NUMBERED_ROWS_SUBQUERY = f"""(
SELECT row_number() OVER (ORDER BY file_no, byte_offset) AS txn_no, * FROM ({PARSED_LINES_SQL}) WHERE status = 'ok'
)"""


def numbered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential IDs to valid lines in file order and derive hour and day from zero-based steps."""
    parsed_df = parse_ledger_lines(_read_ledger_lines(spark, data_dir))
    # Materialize first: row numbering scans its input twice, and parsing is expensive.
    positions_df = materialize(
        parsed_df.select("file_no", "position", "status", "step"), "places"
    ).rows
    numbered_df = assign_transaction_numbers(
        positions_df.filter(is_parsed())
    ).withColumn("transaction_id", transaction_id())
    output_df = numbered_df.select(
        "file_no", col("position").alias("byte_offset"), "transaction_id", "step"
    )
    return with_hour_and_day(output_df, first_step=0)


NUMBERED_ROWS_SQL = f"""
SELECT file_no, byte_offset, printf('TXN%08d', txn_no) AS transaction_id, step,
    (step % 24 + 24) % 24 AS hour, CAST(floor(step / 24) + 1 AS INT) AS day
FROM {_NUMBERED_ROWS_SUBQUERY}
"""


def files_to_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: parse the files, score, load the warehouse and return the analyst queue."""
    return ingest_lines(_read_ledger_lines(spark, data_dir), scratch_warehouse(spark))


FILES_TO_QUEUE_SQL = f"""{build_warehouse_ctes(_NUMBERED_ROWS_SUBQUERY)}, unedited AS (
    SELECT *, fraud_percentage AS sender_historic_fraud_rate, account_drained_count AS sender_prior_drains
    FROM fact JOIN customers ON customer_id = sender_account
){QUEUE_SELECT.format(cases="unedited")}"""
