"""Register stored tables as Spark catalog views, so any session can query them by name.

Each view references only the folders of one table version, so it never returns stale rows from an earlier one.
"""

import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ledgerhound.sources import files
from ledgerhound.sources.table import StoredTable


def create_database(spark: SparkSession, name: str, location: str) -> None:
    if not re.fullmatch(r"[a-z_][a-z0-9_]*", name):
        raise ValueError(
            f"A database name takes lower-case letters, digits and underscores, not {name!r}"
        )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {_text(files.qualify_path(spark, location))}"
    )


def create_or_alter_view(
    spark: SparkSession, database: str, name: str, statement: str
) -> None:
    """Create a view, or alter it atomically so that readers never find it missing."""
    view = f"`{database}`.`{name}`"
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {statement}"
    )


def build_select_statement(table: StoredTable, columns: StructType) -> str:
    """Build SQL that selects `columns` from the snapshot that `table.read()` currently returns."""
    version = table.version()
    if not version.folders:
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in columns
        )
        return f"SELECT {null_columns} WHERE false"
    statement = f"SELECT {', '.join(columns.names)} FROM {_scan(table.spark, table.path, version.folders)} AS kept"
    if version.retired:
        statement += f" ANTI JOIN {_scan(table.spark, table.retired_path, version.retired)} AS retired"
        statement += (
            f" ON kept.{table.key} = retired.{table.key} AND kept.write < retired.write"
        )
    return statement


def _scan(spark: SparkSession, base_path: str, folders: list[str]) -> str:
    base_path = files.qualify_path(spark, base_path)
    pattern = f"{base_path}/{{{','.join(folders)}}}".replace("`", "``")
    return f"parquet.`{pattern}` WITH ('basePath' = {_text(base_path)})"


def _text(value: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", value) + "'"
