"""Read input tables from a data folder, each stored as a Parquet file or folder named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound import schemas

INPUT_SCHEMAS = {
    "ledger": schemas.LEDGER,
    "ledger_lines": schemas.LEDGER_LINES,
    "payment_feed": schemas.PAYMENT_FEED,
    "case_updates": schemas.CASE_UPDATES,
    "brief_requests": schemas.BRIEF_REQUESTS,
    "model_replies": schemas.MODEL_REPLIES,
    "transaction_types": schemas.TRANSACTION_TYPES,
}


def input_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, failing if the table is missing."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))
