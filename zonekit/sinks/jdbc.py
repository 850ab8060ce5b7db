"""Exactly-once appends to a table in a relational database.

Executors write a batch to a staging table in parallel. A single transaction then inserts it into
the target and records it in a commit log table, so replayed batches are detected and skipped.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from zonekit.frames import empty_df
from zonekit.functions.columns import named

LOG_SUFFIX = "_commits"
STAGING_ATTEMPTS = 3

_LOG_SCHEMA = "commit_no int, tag string, bookmark string"
_LOG_TYPES = "tag VARCHAR(512), bookmark VARCHAR(512)"
_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties. Identifiers use ANSI SQL quoting."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16


def _quote_identifier(*parts: str) -> str:
    return ".".join('"' + part.replace('"', '""') + '"' for part in parts)


class JdbcTable:
    """The database table ``schema.name``, with the same append interface as ``Table``."""

    def __init__(self, spark: SparkSession, database: Database, schema: str, name: str):
        self._spark = spark
        self._database = database
        self._schema = schema
        self._target = _quote_identifier(schema, name)
        self._log = _quote_identifier(schema, name + LOG_SUFFIX)
        self._create(
            self._log,
            StructType.fromDDL(_LOG_SCHEMA),
            createTableColumnTypes=_LOG_TYPES,
        )

    @property
    def exists(self) -> bool:
        return self._last('"commit_no"') is not None

    @property
    def bookmark(self) -> str | None:
        return self._last('"bookmark"') or None

    def has(self, tag: str) -> bool:
        return (
            self._value(f'SELECT "tag" FROM {self._log} WHERE "tag" = ?', tag)
            is not None
        )

    def claim(self, writer_id: str) -> None:
        """Enforce a single writer, as another writer's tags could cause new batches to be skipped."""
        owner_id = self._value(
            f'SELECT "bookmark" FROM {self._log} WHERE "commit_no" = 0'
        )
        if owner_id is None:
            with self._transaction() as connection:
                _execute_sql(
                    connection, f"INSERT INTO {self._log} VALUES (0, '', ?)", writer_id
                )
        elif owner_id != writer_id:
            raise ValueError(f"{self._target} is fed from another work folder")

    def read(self, partition_column: str | None = None) -> DataFrame:
        """Read the target table, in parallel if an integer ``partition_column`` is given."""
        reader = self._spark.read.format("jdbc").options(**self._options(self._target))
        if partition_column:
            lower_bound, upper_bound = (
                self._value(
                    f"SELECT {agg}({_quote_identifier(partition_column)}) FROM {self._target}"
                )
                for agg in ("MIN", "MAX")
            )
            reader = reader.options(
                partitionColumn=partition_column,
                lowerBound=lower_bound or 0,
                upperBound=upper_bound or 0,
            )
        return reader.load()

    def append(
        self, df: DataFrame, *, tag: str = "", bookmark: str | None = None
    ) -> Self:
        """Append rows unless ``tag`` is already committed. Nested columns are serialized as JSON.

        Creates the target from the DataFrame's schema if needed and adds any missing columns.
        """
        if tag and self.has(tag):
            return self
        nested_columns = [
            column.name
            for column in df.schema
            if isinstance(column.dataType, _NESTED_TYPES)
        ]
        df = df.withColumns({name: F.to_json(named(name)) for name in nested_columns})
        self._create(self._target, df.schema)
        expected_count = df.count()
        for _ in range(STAGING_ATTEMPTS):
            with self._staged(df) as staging_table:
                # A task that is lost after committing is retried and stages duplicate rows.
                if (
                    int(self._value(f"SELECT COUNT(*) FROM {staging_table}"))
                    == expected_count
                ):
                    self._publish(staging_table, tag, bookmark)
                    return self
        raise OSError(
            f"could not stage exactly {expected_count} rows for {self._target}"
        )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        staging_table = _quote_identifier(self._schema, f"staging_{uuid4().hex}")
        self._create(staging_table, df.schema)
        try:
            self._write(df, staging_table, "append")
            yield staging_table
        finally:
            with self._transaction() as connection:
                _execute_sql(connection, f"DROP TABLE {staging_table}")

    def _publish(self, staging_table: str, tag: str, bookmark: str | None) -> None:
        commit_no = int(self._last('"commit_no"') or 0) + 1
        with self._transaction() as connection:
            staging_columns = _columns(connection, staging_table)
            target_columns = _columns(connection, self._target)
            for column in [
                column for column in staging_columns if column not in target_columns
            ]:
                _execute_sql(
                    connection,
                    f"ALTER TABLE {self._target} ADD COLUMN {column} {staging_columns[column]}",
                )
            columns = ", ".join(staging_columns)
            _execute_sql(
                connection,
                f"INSERT INTO {self._target} ({columns}) SELECT {columns} FROM {staging_table}",
            )
            log_entry = commit_no, tag, bookmark or ""
            _execute_sql(
                connection, f"INSERT INTO {self._log} VALUES (?, ?, ?)", *log_entry
            )

    def _options(self, table: str) -> dict[str, str]:
        return {
            **self._database.properties,
            "url": self._database.url,
            "dbtable": table,
            "numPartitions": str(self._database.max_connections),
        }

    def _create(self, table: str, schema: StructType, **options: str) -> None:
        """Create a table if it doesn't exist."""
        self._write(empty_df(self._spark, schema), table, "ignore", **options)

    def _write(self, df: DataFrame, table: str, mode: str, **options: str) -> None:
        df.write.format("jdbc").options(**self._options(table), **options).mode(
            mode
        ).save()

    def _last(self, column: str) -> str | None:
        latest_first_clause = 'WHERE "commit_no" > 0 ORDER BY "commit_no" DESC'
        return self._value(f"SELECT {column} FROM {self._log} {latest_first_clause}")

    def _value(self, sql: str, *parameters: object) -> str | None:
        with self._transaction() as connection:
            result = _execute_sql(connection, sql, *parameters)
            return result.getString(1) if result.next() else None

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._database.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(
            self._database.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _execute_sql(connection, sql: str, *parameters: object):
    statement = connection.prepareStatement(sql)
    for position, value in enumerate(parameters, start=1):
        statement.setObject(position, value)
    statement.execute()
    return statement.getResultSet()


def _columns(connection, table: str) -> dict[str, str]:
    """Map a table's quoted column names to their native database types."""
    result = _execute_sql(connection, f"SELECT * FROM {table} WHERE 1 = 0")
    metadata, columns = result.getMetaData(), {}
    for position in range(1, metadata.getColumnCount() + 1):
        data_type = metadata.getColumnTypeName(position)
        if data_type.upper() in ("DECIMAL", "NUMERIC"):
            data_type += (
                f"({metadata.getPrecision(position)}, {metadata.getScale(position)})"
            )
        columns[_quote_identifier(metadata.getColumnName(position))] = data_type
    result.close()
    return columns
