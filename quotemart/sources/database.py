"""Read from and append to relational database tables over JDBC."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from quotemart.schema import MAX_TEXT_LENGTH, Table

JDBC_URL_KEY = "spark.quotemart.jdbc.url"

_JDBC_BATCH_SIZE = 5_000
_MAX_LOAD_ATTEMPTS = 3
# JDBC's date type silently shifts these ten dates, so they are written as strings via a staging table.
_GREGORIAN_GAP_PREDICATE = "BETWEEN DATE '1582-10-05' AND DATE '1582-10-14'"
_DERBY_SETTINGS = {
    # Derby would otherwise write its log into the working directory.
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    # A task writing many rows may escalate to a table lock. Other tasks should wait rather than time out.
    "derby.locks.waitTimeout": "-1",
}


@dataclass(frozen=True)
class Database:
    """A JDBC database. `properties` holds connection settings such as user and password."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16
    text_type: str = f"varchar({MAX_TEXT_LENGTH})"
    in_process: bool = False

    def create_if_absent(self, table: Table) -> None:
        """Create the table with its declared types. An existing table is left unchanged."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            name = (
                table.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.name
            )
            exists = metadata.getTables(
                connection.getCatalog(), connection.getSchema(), name, None
            ).next()
        if not exists:
            types = (
                self.text_type if sql_type == "string" else sql_type
                for sql_type in table.columns.values()
            )
            columns = map(" ".join, zip(self._quoted(table.columns), types))
            self._execute(f"CREATE TABLE {table.name} ({', '.join(columns)})")

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` with exactly-once semantics, matching columns by name.

        If an executor is lost just after committing, the task retry writes duplicate rows. Executors
        therefore write to a staging table, which is copied in one statement if its row count matches.
        An in-process database cannot outlive an executor, so it is written to directly.
        """
        date_columns = [
            name for name, sql_type in table.columns.items() if sql_type == "date"
        ]
        if self.in_process:
            has_gap_date = " OR ".join(
                [
                    "false",
                    *(
                        f"(`{name}` {_GREGORIAN_GAP_PREDICATE}) IS TRUE"
                        for name in date_columns
                    ),
                ]
            )
            self._write(table, df.filter(f"NOT ({has_gap_date})"))
            df = df.filter(has_gap_date)
        if not (n_rows := df.count()):
            return
        quoted = dict(zip(table.columns, self._quoted(table.columns)))
        columns = ", ".join(quoted.values())
        values = ", ".join(
            f"date(CAST({q} AS char(10)))" if name in date_columns else q
            for name, q in quoted.items()
        )
        for _ in range(_MAX_LOAD_ATTEMPTS):
            staging = replace(
                table.with_columns(**dict.fromkeys(date_columns, "string")),
                name=f"loading_{uuid4().hex}",
            )
            self.create_if_absent(staging)
            try:
                self._write(staging, df)
                if self._number(f"SELECT count(*) FROM {staging.name}") == n_rows:
                    self._execute(
                        f"INSERT INTO {table.name} ({columns}) SELECT {values} FROM {staging.name}"
                    )
                    return
            finally:
                self._execute(f"DROP TABLE {staging.name}")
        raise RuntimeError(
            f"Tasks kept being repeated; nothing was appended to {table.name}"
        )

    def read(self, table: Table, partition_column: str) -> DataFrame:
        """Read the table over parallel connections, range-partitioned on an integer column."""
        (quoted_column,) = self._quoted([partition_column])
        reader = self.spark.read.options(
            partitionColumn=partition_column,
            lowerBound=self._number(f"SELECT min({quoted_column}) FROM {table.name}"),
            upperBound=self._number(f"SELECT max({quoted_column}) FROM {table.name}"),
            numPartitions=self.max_connections,
            fetchsize=_JDBC_BATCH_SIZE,
        )
        columns = (
            f"CAST({name} AS char(10)) AS {name}" if sql_type == "date" else name
            for name, sql_type in zip(
                self._quoted(table.columns), table.columns.values()
            )
        )
        subquery = f"(SELECT {', '.join(columns)} FROM {table.name}) dates_as_text"
        return table.conform(
            reader.jdbc(self.url, subquery, properties=dict(self.properties))
        )

    def _write(self, table: Table, df: DataFrame) -> None:
        writer = table.conform(df).write.options(
            numPartitions=self.max_connections, batchsize=_JDBC_BATCH_SIZE
        )
        writer.jdbc(self.url, table.name, "append", dict(self.properties))

    def _quoted(self, columns: Iterable[str]) -> list[str]:
        with self._connection() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return [f"{quote}{column}{quote}" for column in columns]

    def _execute(self, sql: str) -> None:
        with self._connection() as connection:
            connection.createStatement().execute(sql)

    def _number(self, sql: str) -> int:
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(sql)
            result.next()
            return result.getLong(1)

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an in-memory Derby database embedded in the driver JVM, with no server or port.

    Other processes cannot access it, so it only works in local mode.
    """
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Executors cannot reach an embedded database; set {JDBC_URL_KEY}"
        )
    for name, value in _DERBY_SETTINGS.items():
        spark._jvm.java.lang.System.setProperty(name, value)
    # Spark can write null strings to Derby only as CLOBs, and Derby counts a code point as up to two characters.
    text_type = f"clob({2 * MAX_TEXT_LENGTH})"
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    # Disable predicate pushdown because Derby cannot compare CLOBs.
    return Database(
        spark, url, {"pushDownPredicate": "false"}, 4, text_type, in_process=True
    )


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database at the session's `spark.quotemart.jdbc.url`, or a new embedded one if unset."""
    url = spark.conf.get(JDBC_URL_KEY, None)
    return Database(spark, url) if url else create_embedded_database(spark)
