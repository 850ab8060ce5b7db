"""Read raw files as tables. Columns are resolved by name, so header order doesn't matter."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from zonekit.frames import computed_once, join_spread, with_match_flag
from zonekit.functions import keys
from zonekit.functions.columns import applied, first_match, let
from zonekit.sources import objects, records
from zonekit.storage import materialize


def get_partition_value(name: str) -> Column:
    """Return the value of a file's first partition folder with the given name."""
    position = F.array_position(objects.partition_names(), name)
    return F.get(objects.partition_values(), (position - 1).cast("int"))


def fitted_values(record: Column) -> Column:
    """Align a record with the table's ``data_columns``, as one struct per column.

    ``misfits`` flags a type mismatch. ``text`` is null if the value is missing or mismatched.
    """

    def check_type(token: Column, column: Column) -> Column:
        value = records.file_value(token)
        invalid = F.struct(
            F.lit(None).cast("string").alias("text"), F.lit(True).alias("misfits")
        )
        valid = F.struct(value.text.alias("text"), F.lit(False).alias("misfits"))
        return F.when(value.misfits(column["type"]), invalid).otherwise(valid)

    reordered = let(
        F.map_from_arrays(record["names"], record["tokens"]),
        lambda token_map: F.transform(
            "data_columns", lambda column: token_map[column["name"]]
        ),
    )
    in_schema_order = record["names"] == F.col("data_columns.name")
    tokens = F.when(in_schema_order, record["tokens"]).otherwise(reordered)
    return F.zip_with(tokens, "data_columns", check_type)


def list_registered_files(
    listing: DataFrame, tables: DataFrame, partitions: DataFrame
) -> DataFrame:
    """List each table's files. For partitioned tables, only registered partitions are included."""
    is_partitioned = F.size("partition_keys") > 0
    values = F.when(is_partitioned, objects.partition_values()).otherwise(F.array())
    table_metadata = tables.select(
        "table_id", "location", "data_columns", "partition_keys"
    )
    files = listing.join(table_metadata, "location").withColumn(
        "partition_values", values
    )
    flagged = with_match_flag(
        files, "_registered", partitions, ["table_id", "partition_values"]
    )
    return flagged.filter(~is_partitioned | F.col("_registered")).drop("_registered")


def scan_tables(files: DataFrame) -> DataFrame:
    """Read well-formed records into ``column_values``. ``files`` must include ``data_columns``."""
    valid_records = records.sound(records.read_records(files))
    return valid_records.withColumn(
        "column_values", applied(fitted_values, "record")["text"]
    )


def read_table(
    stored_objects: DataFrame, table: Row, partitions: DataFrame
) -> DataFrame:
    """Read a catalog table as a DataFrame of typed data columns followed by partition columns.

    Filters on partition columns prune files before they are parsed.
    """
    prefix = table.location.removeprefix(f"{keys.SCHEME}{table.bucket}/")
    in_location = (F.col("bucket") == table.bucket) & F.col("object_key").startswith(
        prefix
    )
    files = objects.data_files(
        stored_objects.filter(in_location), *records.RECORD_EXTENSIONS
    )
    files = computed_once(files, partition_values=objects.partition_values())
    if table.partition_keys:
        registered = partitions.filter(F.col("table_id") == table.table_id)
        registered = materialize(registered.select("partition_values").distinct())
        files = join_spread(files, registered, ["partition_values"], ["object_key"])
    schema = {
        name: dtype
        for name, dtype in table.data_columns
        if name not in table.partition_keys
    }
    return read_typed_columns(files, schema, *partition_columns(table))


def read_typed_columns(
    files: DataFrame, schema: Mapping[str, str], *extra_columns: Column
) -> DataFrame:
    """Read well-formed records, selecting only the given columns. Type mismatches become null."""
    valid_records = records.sound(records.read_records(files))
    extracted, values = records.extract_values(
        valid_records, schema, records.file_value
    )
    columns = [
        values[name].fitting(data_type).alias(name)
        for name, data_type in schema.items()
    ]
    return extracted.select(*columns, *extra_columns)


def partition_columns(table: Row) -> list[Column]:
    """Expand ``partition_values`` into one named column per partition key of the table."""
    return [
        F.get("partition_values", i).alias(key)
        for i, key in enumerate(table.partition_keys)
    ]


def rejection_reason() -> Column:
    """Return why a row of :func:`~zonekit.sources.records.read_records` is rejected, or null."""
    return first_match(
        [
            (F.col("file_format") == "unreadable", "unreadable_file"),
            (F.col("line").isNull(), "no_records"),
            (F.col("record").isNull(), "broken_record"),
        ]
    )


def read_typed_records(files: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Read records and add a typed column per schema field. Type mismatches become null.

    Malformed records and files without records get a rejection ``reason``.
    """
    extracted, values = records.extract_values(
        records.read_records(files), schema, records.file_value
    )
    columns = {
        name: values[name].fitting(data_type) for name, data_type in schema.items()
    }
    return extracted.withColumns({**columns, "reason": rejection_reason()})
