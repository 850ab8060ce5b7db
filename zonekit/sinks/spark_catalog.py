"""Register directories as Spark SQL tables. All are external, so data files are never modified."""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from zonekit.functions.columns import quoted
from zonekit.sinks.tables import Table
from zonekit.storage import StoragePath

_PARTITIONS_PER_STATEMENT = 500
_LOAD_COLUMN = "load_no"


def escape_name(text: str) -> str:
    """Escape a table or directory name. Unsafe and uppercase characters become ``_0x<code>_``."""
    return re.sub(r"[^a-z0-9_]|_(?=0x)", lambda match: f"_0x{ord(match[0]):x}_", text)


def _unescape_name(name: str) -> str:
    return re.sub(r"_0x([0-9a-f]+)_", lambda match: chr(int(match[1], 16)), name)


def _quote_literal(value: object) -> str:
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", str(value)) + "'"


@dataclass(frozen=True)
class SparkDatabase:
    """A database in the session catalog, created at ``home`` along with its first table."""

    name: str
    home: StoragePath

    def register(self, name: str, table: Table) -> DataFrame:
        """Register a table's current snapshot under ``name`` and return it as a DataFrame.

        A table with multiple active commits gets one ``load_no`` partition per commit.
        """
        schema = table.schema
        locations = table.locations()
        create = partial(
            self.create, name, file_format=table.file_format, options=table.options
        )
        if len(locations) == 1:
            create(schema, location=locations[0], partition_by=table.partition_by)
            if table.partition_by:
                self._sql(f"ALTER TABLE {self._full(name)} RECOVER PARTITIONS")
        elif table.partition_by or table.merge:
            raise ValueError(f"write {table.folder} in full before registering it")
        else:
            create(
                schema.add(_LOAD_COLUMN, "integer"),
                location=str(table.folder),
                partition_by=[_LOAD_COLUMN],
            )
            self.add_partitions(
                name, (({_LOAD_COLUMN: n}, path) for n, path in enumerate(locations, 1))
            )
        return self.read(name)

    def create(
        self,
        name: str,
        schema: StructType,
        file_format: str,
        options: Mapping[str, str],
        location: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Create or replace an external table."""
        db_location = _quote_literal(self.home)
        self._sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION {db_location}"
        )
        self.drop(name)
        clauses = [
            f"CREATE TABLE {self._full(name)} ({schema.toDDL()}) USING {file_format}"
        ]
        if options:
            pairs = (
                f"{_quote_literal(key)} {_quote_literal(value)}"
                for key, value in options.items()
            )
            clauses.append(f"OPTIONS ({', '.join(pairs)})")
        if partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
        self._sql(" ".join([*clauses, f"LOCATION {_quote_literal(location)}"]))

    def add_partitions(
        self, name: str, partitions: Iterable[tuple[Mapping, str]]
    ) -> None:
        """Add partitions from ``(partition_spec, location)`` pairs, skipping existing ones."""
        for batch in batched(partitions, _PARTITIONS_PER_STATEMENT):
            clauses = []
            for partition_spec, location in batch:
                pairs = (
                    f"{quoted(key)} = {_quote_literal(value)}"
                    for key, value in partition_spec.items()
                )
                clauses.append(
                    f"PARTITION ({', '.join(pairs)}) LOCATION {_quote_literal(location)}"
                )
            self._sql(
                f"ALTER TABLE {self._full(name)} ADD IF NOT EXISTS {' '.join(clauses)}"
            )
        self.home.spark.catalog.refreshTable(self._full(name))

    def table_names(self) -> list[str]:
        if not self.home.spark.catalog.databaseExists(self.name):
            return []
        tables = self._sql(f"SHOW TABLES IN {quoted(self.name)}").collect()
        return [
            _unescape_name(table.tableName) for table in tables if not table.isTemporary
        ]

    def layout(self, name: str) -> tuple[str, list[str]]:
        """Return a table's file format and partition columns."""
        metadata_json = self._sql(
            f"DESCRIBE EXTENDED {self._full(name)} AS JSON"
        ).first()[0]
        metadata = json.loads(metadata_json)
        return metadata["provider"], metadata.get("partition_columns", [])

    def drop(self, name: str) -> None:
        """Drop an external table if it exists, leaving its data files in place."""
        catalog = self.home.spark.catalog
        qualified_name = self._full(name)
        if not catalog.tableExists(qualified_name):
            return
        if catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{qualified_name} isn't external: dropping it would delete data"
            )
        self._sql(f"DROP TABLE {qualified_name}")

    def read(self, name: str) -> DataFrame:
        return self.home.spark.table(self._full(name))

    def _full(self, name: str) -> str:
        return f"{quoted(self.name)}.{quoted(escape_name(name))}"

    def _sql(self, statement: str) -> DataFrame:
        return self.home.spark.sql(statement)
