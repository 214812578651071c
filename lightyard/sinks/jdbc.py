"""History tables in a SQL database such as PostgreSQL. The JDBC driver must be on the classpath."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lightyard.feeds import Feed
from lightyard.sinks.history import (
    History,
    HighWaterMarks,
    history_schema,
    validate_identifier,
)
from lightyard.sinks.tables import BatchTable

_SQL_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
}


class JdbcHistory(History):
    """A JDBC-backed history table, created if it does not exist.

    An existing table keeps its schema: ids continue from its highest id, and only its existing
    columns are written. It must have ``id`` and the feed's value columns. Any database sequence
    backing ``id`` is not advanced.

    Spark commits each partition separately, so executors load a batch into a staging table. A
    single transaction then inserts it into the history table and records it in ``<table>_batches``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        feed: Feed,
        quarantine: BatchTable | None = None,
        writer: str = "consumer",
        *,
        table: str | None = None,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        super().__init__(feed, quarantine, writer)
        self._spark = spark
        self._url = url
        self._connections = connections
        self._table = validate_identifier(table or feed.table)
        self._batches = f"{self._table}_batches"
        self._properties = dict(properties or {})
        self._schema = StructType.fromDDL(history_schema(feed))

        required = {"id", *(field.column for field in feed.fields if field.required)}
        self._create_if_absent(
            self._table, f'{self._columns(required)}, PRIMARY KEY ("id")'
        )
        self._spelled = self._column_names()
        if missing := [
            name for name in ("id", *feed.columns) if name not in self._spelled
        ]:
            raise ValueError(
                f"Cannot continue table {self._table}: it lacks {', '.join(missing)}."
            )
        self._schema = StructType(
            [field for field in self._schema if field.name in self._spelled]
        )
        self._create_if_absent(
            self._batches,
            "writer VARCHAR(128) NOT NULL, batch_id BIGINT NOT NULL, last_id BIGINT NOT NULL, "
            "PRIMARY KEY (writer, batch_id)",
        )

    def holds(self, batch_id: int) -> bool:
        predicate = f"writer = '{self.writer}' AND batch_id = {batch_id:d}"
        return (
            self._number(f"SELECT COUNT(*) FROM {self._batches} WHERE {predicate}") > 0
        )

    def last_id(self) -> int:
        max_table_id = self._number(
            f'SELECT MAX("{self._spelled["id"]}") FROM {self._table}'
        )
        return max(
            max_table_id, self._number(f"SELECT MAX(last_id) FROM {self._batches}")
        )

    def read(self) -> DataFrame:
        return self._spark.read.jdbc(
            self._url,
            self._table,
            column="id",
            lowerBound=0,
            upperBound=max(self.last_id(), self._connections),
            numPartitions=self._connections,
            properties={**self._properties, "preferTimestampNTZ": "true"},
        )

    def _store(self, df: DataFrame, batch_id: int, marks: HighWaterMarks) -> None:
        staging = f"{self._table}_{uuid.uuid4().hex[:16]}"
        source_cols = ", ".join(f'"{name}"' for name in self._schema.names)
        target_cols = ", ".join(
            f'"{self._spelled[name]}"' for name in self._schema.names
        )
        batch_record = f"'{self.writer}', {batch_id:d}, {marks.last_id:d}"
        self._execute(f"CREATE TABLE {staging} ({self._columns(set())})")
        try:
            df.select(*self._schema.names).repartition(self._connections).write.jdbc(
                self._url, staging, "append", {"batchsize": "10000", **self._properties}
            )
            # Deduplicate with DISTINCT, because a task lost right after its commit is retried.
            self._execute(
                f"INSERT INTO {self._table} ({target_cols}) SELECT DISTINCT {source_cols} FROM {staging}",
                f"INSERT INTO {self._batches} VALUES ({batch_record})",
            )
        finally:
            self._execute(f"DROP TABLE {staging}")

    def _columns(self, required: set[str]) -> str:
        return ", ".join(
            f'"{field.name}" {_SQL_TYPES[field.dataType.simpleString()]}'
            + (" NOT NULL" if field.name in required else "")
            for field in self._schema
        )

    def _column_names(self) -> dict[str, str]:
        """Map each lowercase column name to its exact name in the database."""
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as stmt:
            metadata = stmt.executeQuery(
                f"SELECT * FROM {self._table} WHERE 1 = 0"
            ).getMetaData()
            names = [
                metadata.getColumnName(i + 1) for i in range(metadata.getColumnCount())
            ]
        return {name.lower(): name for name in names}

    def _create_if_absent(self, table: str, columns_ddl: str) -> None:
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.lower()
            )
            with closing(
                metadata.getTables(None, connection.getSchema(), stored_name, None)
            ) as tables:
                is_missing = not tables.next()
        if is_missing:
            self._execute(f"CREATE TABLE {table} ({columns_ddl})")

    def _execute(self, *statements: str) -> None:
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as stmt:
            for sql in statements:
                stmt.execute(sql)

    def _number(self, query: str) -> int:
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as stmt:
            result_set = stmt.executeQuery(query)
            result_set.next()
            return result_set.getLong(1)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
