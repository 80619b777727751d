"""Load tables into a JDBC warehouse atomically, so readers never see a partial load."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hearthlake.storage import files
from hearthlake.storage.scratch import new_scratch_path

URL_CONFIG_KEY = "spark.hearthlake.warehouse.url"
MAX_LOAD_ATTEMPTS = 3


class IncompleteLoadError(RuntimeError):
    """Raised when the loaded row count differs from the source row count on every attempt."""


@dataclass(frozen=True)
class Warehouse:
    """A database that Spark accesses over JDBC.

    `options` are Spark's JDBC options, such as `user`, `password` or `createTableColumnTypes`.
    `max_connections` limits the number of concurrent write tasks.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16

    def replace_table(self, df: DataFrame, table: str) -> int:
        """Create or replace `table` with `df` and return the number of rows loaded.

        Executors load a staging table in parallel, which is then swapped in within one transaction.
        Since this recreates the table, grant read privileges on the schema, not the table.
        """
        staging_table = f"{table}_load_{uuid.uuid4().hex[:8]}"
        for name in (table, staging_table):
            self._write(df.where("false"), name, mode="ignore")
        with self._connection(df.sparkSession) as connection:
            statement = connection.createStatement()
            try:
                loaded_count = self._fill(connection, staging_table, df)
                for sql in self._swap(table, staging_table):
                    statement.executeUpdate(sql)
            except Exception:
                connection.rollback()
                statement.executeUpdate(f"DROP TABLE {staging_table}")
                connection.commit()
                raise
            connection.commit()
        return loaded_count

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        partition_column: str,
        lower: str,
        upper: str,
    ) -> DataFrame:
        """Read a whole table in parallel, partitioned on a numeric, date or timestamp column.

        The `lower` and `upper` bounds only set the partition stride; they don't filter rows.
        """
        partitioning = {
            "partitionColumn": partition_column,
            "lowerBound": lower,
            "upperBound": upper,
        }
        options = {
            "numPartitions": str(self.max_connections),
            "fetchsize": "10000",
            **partitioning,
            **self.options,
        }
        return spark.read.jdbc(self.url, table, properties=options)

    def _fill(self, connection: Any, staging_table: str, df: DataFrame) -> int:
        """Load the staging table and verify its row count, restarting the load on a mismatch.

        A task that fails just after committing is retried by Spark and inserts duplicate rows.
        """
        statement = connection.createStatement()
        expected_count = df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            self._write(df, staging_table, mode="append")
            loaded_count = _count_rows(statement, staging_table)
            if loaded_count == expected_count:
                return loaded_count
            statement.executeUpdate(f"DELETE FROM {staging_table}")
            connection.commit()
        raise IncompleteLoadError(
            f"Sent {expected_count} rows to {staging_table} but {loaded_count} arrived"
        )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        options = {
            "numPartitions": str(self.max_connections),
            "batchsize": "10000",
            **self.options,
        }
        df.write.jdbc(self.url, table, mode, options)

    def _swap(self, target: str, staging: str) -> list[str]:
        dialect = self.url.split(":")[1]
        unqualified_name = target.rpartition(".")[2]
        if dialect in ("mysql", "mariadb"):
            # These databases implicitly commit each DDL statement, so both renames must be in a single statement.
            return [
                f"RENAME TABLE {target} TO {staging}_old, {staging} TO {target}",
                f"DROP TABLE {staging}_old",
            ]
        if dialect in ("derby", "db2"):
            return [
                f"DROP TABLE {target}",
                f"RENAME TABLE {staging} TO {unqualified_name}",
            ]
        return [
            f"DROP TABLE {target}",
            f"ALTER TABLE {staging} RENAME TO {unqualified_name}",
        ]

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator[Any]:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.close()


def get_session_warehouse(spark: SparkSession) -> Warehouse:
    """The warehouse whose JDBC URL the session names in `spark.hearthlake.warehouse.url`.

    Without that setting a single-machine session gets a new embedded Derby database for a trial
    load. Only this process can see such a database, so it is refused on a cluster.
    """
    url = spark.conf.get(URL_CONFIG_KEY, None)
    if url:
        return Warehouse(url)
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {URL_CONFIG_KEY} to a database that every executor can reach"
        )
    # Prevent Derby from leaving a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    database_path = (
        files.resolve_hadoop_path(spark, new_scratch_path(spark, "warehouse"))[1]
        .toUri()
        .getPath()
    )
    return Warehouse(f"jdbc:derby:{database_path};create=true")


def _count_rows(statement: Any, table: str) -> int:
    result_set = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
    try:
        result_set.next()
        return result_set.getLong(1)
    finally:
        result_set.close()
