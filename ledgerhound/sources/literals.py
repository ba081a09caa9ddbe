"""Build small DataFrames from literal values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Sequence[tuple]
) -> DataFrame:
    """Embed `rows` as literals in the query plan, avoiding the Python workers `createDataFrame` would start."""
    records = array(*(struct(*map(lit, row)) for row in rows)).cast(ArrayType(schema))
    # The limit gives the optimizer the row count, so it can eliminate joins with an empty table.
    return spark.range(1, numPartitions=1).select(inline(records)).limit(len(rows))
