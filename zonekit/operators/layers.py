"""Catalog for the curation and distribution layers. Grants apply as they do to raw tables."""

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonekit.frames import empty_df, single_row_df
from zonekit.functions.columns import named
from zonekit.lake import Lake
from zonekit.operators.grants import TABLE
from zonekit.operators.loading import KeyedTable
from zonekit.sinks.tables import Table
from zonekit.storage import StoragePath

CURATION, DISTRIBUTION = "cur", "dst"


class LayerCatalog:
    """Stores each table's layer, schema, format and partitions, keyed by tenant and table name."""

    def __init__(self, lake: Lake):
        self._spark = lake.spark
        self.entries = KeyedTable(lake.work / "layer_catalog", TABLE, ["version"])

    def register(self, tenant: str, layer: str, name: str, table: Table) -> None:
        """Register the table's current snapshot as ``name``. Existing grants on the name still apply."""
        folders = table.locations()
        if pattern := "/".join("*=*" for _ in table.partition_by):
            roots = [StoragePath(self._spark, folder) for folder in folders]
            folders = [partition for root in roots for partition in root.glob(pattern)]
        entry = {
            "tenant": tenant,
            "table_name": name,
            "version": self.entries.version + 1,
            "layer": layer,
            "location": str(table.folder),
            "schema": table.schema.json(),
            "file_format": table.file_format,
            "options": json.dumps(dict(table.options)),
        }
        arrays = {"partition_keys": table.partition_by, "partitions": folders}
        entry |= {
            key: F.from_json(F.lit(json.dumps(arrays[key])), "array<string>")
            for key in arrays
        }
        columns = (F.lit(value).alias(key) for key, value in entry.items())
        self.entries.append(single_row_df(self._spark).select(*columns))

    def tables(self, condition: Column) -> dict[str, DataFrame]:
        """Read the registered partitions of each table whose entry matches ``condition``."""
        entries = (
            self.entries.read().filter(condition).collect()
            if self.entries.exists
            else []
        )
        return {entry.table_name: self._read(entry) for entry in entries}

    def _read(self, entry: Row) -> DataFrame:
        schema = StructType.fromJson(json.loads(entry.schema))
        if not entry.partitions:
            return empty_df(self._spark, schema)
        options = {**json.loads(entry.options), "basePath": entry.location}
        df = self._spark.read.load(
            entry.partitions, entry.file_format, schema, **options
        )
        return df.select(*map(named, schema.names))
