"""Bulk copy warehouse tables to and from a SQL database over JDBC."""

import logging
import re
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, lit, xxhash64
from pyspark.sql.types import StructType

from ledgerhound.sources.scratch import new_scratch_path, workspace
from ledgerhound.sources.waves import Waves, in_waves

log = logging.getLogger(__name__)

# Strings generated by the library are short. Other strings use the database's unbounded text type.
_SHORT_TEXT_COLUMNS = (
    "transaction_id",
    "transaction_size",
    "transaction_type",
    "priority",
)
_COPY_ATTEMPTS = 3
# Maximum string length that all common databases can index.
_INDEXED_TEXT_LENGTH = 255
# Number of keys sampled into `<table>_keys`, which readers use to compute balanced partition bounds.
_LANDMARKS = 1024

URL_SETTING = "spark.ledgerhound.jdbc.url"


@dataclass(frozen=True)
class Database:
    """A JDBC database reachable from every executor, with options such as `user` and `password`."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 100_000
    transaction_rows: int = 1_000_000

    def replace_table(self, table: str, df: DataFrame) -> int:
        """Overwrite the table with `df`, creating it if needed, and return the row count.

        The first column is the key and is indexed. The rows are materialized once and written in batches,
        with each connection committing about `transaction_rows` per batch. Spark retries a task whose
        executor is lost just after committing, so the row count is verified and the copy retried on a mismatch.
        """
        spark, key_field = df.sparkSession, df.schema[0]
        varchar_lengths = {
            name: 64 for name in df.columns if name in _SHORT_TEXT_COLUMNS
        }
        with workspace(spark) as store:
            batches = in_waves(df, self.connections * self.transaction_rows, store)
            is_indexable = batches.rows.filter(
                length(key_field.name) > _INDEXED_TEXT_LENGTH
            ).isEmpty()
            if is_indexable and key_field.dataType.typeName() == "string":
                varchar_lengths[key_field.name] = _INDEXED_TEXT_LENGTH
            self._copy(table, batches, varchar_lengths)
            keys_df = batches.rows.select(key_field.name).filter(
                isnotnull(key_field.name) & lit(is_indexable)
            )
            self._write(
                f"{table}_keys",
                keys_df.orderBy(xxhash64(key_field.name)).limit(_LANDMARKS),
                "overwrite",
                varchar_lengths,
            )
        if is_indexable:
            self._index(spark, table, key_field.name)
        return batches.count

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        slices: int | None = None,
    ) -> DataFrame:
        """Read a table written by `replace_table` and cast it to `schema`.

        The read is partitioned into `slices` balanced ranges of the indexed key: one per connection by default,
        1,024 at most. Keys too long to index cannot be compared in the database and yield a single partition.
        """
        dialect, slices = self._dialect(spark), slices or self.connections
        key = dialect.quoteIdentifier(schema[0].name)
        # Sort the sampled keys in the database, because its collation may differ from Spark's.
        sampled_keys = self._column(spark, f"SELECT {key} FROM {table}_keys ORDER BY 1")
        bound_indices = sorted(
            {i * len(sampled_keys) // slices for i in range(slices)} - {0}
        )
        bounds = [dialect.compileValue(sampled_keys[i]) for i in bound_indices]
        predicates = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        predicates += (
            [f"{key} < {bounds[0]}", f"{key} >= {bounds[-1]}", f"{key} IS NULL"]
            if bounds
            else ["1 = 1"]
        )
        options = {**self.options, "fetchsize": str(self.batch_rows)}
        df = spark.read.jdbc(self.url, table, predicates=predicates, properties=options)
        return df.select(*(col(column.name).cast(column.dataType) for column in schema))

    def _copy(
        self, table: str, batches: Waves, varchar_lengths: Mapping[str, int]
    ) -> None:
        for _ in range(_COPY_ATTEMPTS):
            for batch_index, batch_df in enumerate(batches or [batches.rows]):
                repartitioned_df = batch_df.repartition(
                    self.connections, batch_df.columns[0]
                )
                self._write(
                    table,
                    repartitioned_df,
                    "append" if batch_index else "overwrite",
                    varchar_lengths,
                )
            (stored_count,) = self._column(
                batches.rows.sparkSession, f"SELECT COUNT(*) FROM {table}"
            )
            if stored_count == batches.count:
                return
            log.warning(
                "Table %s holds %d rows after %d were sent",
                table,
                stored_count,
                batches.count,
            )
        raise RuntimeError(
            f"Table {table} still differs from its source after {_COPY_ATTEMPTS} copies"
        )

    def _write(
        self, table: str, df: DataFrame, mode: str, varchar_lengths: Mapping[str, int]
    ) -> None:
        options = {
            **self.options,
            "truncate": "true",
            "batchsize": str(self.batch_rows),
        }
        if varchar_columns := [
            f"{name} VARCHAR({varchar_lengths[name]})"
            for name in df.columns
            if name in varchar_lengths
        ]:
            options["createTableColumnTypes"] = ", ".join(varchar_columns)
        df.write.jdbc(self.url, table, mode, options)

    def _index(self, spark: SparkSession, table: str, key: str) -> None:
        index_name = re.sub(r"\W", "_", f"{table}_by_key")
        try:
            with self._statement(spark) as statement:
                statement.execute(
                    f"CREATE INDEX {index_name} ON {table} ({self._dialect(spark).quoteIdentifier(key)})"
                )
        except Py4JJavaError as error:
            # A truncated table keeps its index, and there is no portable way to check whether it exists.
            log.info(
                "Made no new index on %s: %s", table, error.java_exception.getMessage()
            )

    def _dialect(self, spark: SparkSession):
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    @contextmanager
    def _statement(self, spark: SparkSession) -> Iterator:
        """Yield a JDBC statement on a connection opened through Spark's connection factory."""
        settings = spark._jvm.PythonUtils.toScalaMap(
            {**self.options, "url": self.url, "dbtable": "none"}
        )
        options = (
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
                settings
            )
        )
        with closing(
            self._dialect(spark).createConnectionFactory(options).apply(-1)
        ) as connection:
            yield connection.createStatement()

    def _column(self, spark: SparkSession, query: str) -> list:
        """Run a query and return its first column in result order. Intended for small results only."""
        with self._statement(spark) as statement:
            result_set = statement.executeQuery(query)
            return [result_set.getObject(1) for _ in iter(result_set.next, False)]


def configured_database(spark: SparkSession) -> Database:
    """Return the database configured by `spark.ledgerhound.jdbc.url`.

    A local session without that setting gets a new embedded Derby database in scratch space. It is
    only visible to the current process, so it can't be used by a session with separate executors.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return Database(url)
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        scratch_uri = urlsplit(new_scratch_path(spark, "database"))
        if scratch_uri.scheme in ("", "file"):
            return Database(
                f"jdbc:derby:{scratch_uri.path};create=true", batch_rows=5_000
            )
    raise RuntimeError(f"Set {URL_SETTING} to a database that every executor can reach")
