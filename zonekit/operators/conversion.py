"""Convert landed files to formats that can be cataloged, and archive the originals."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.formats import decoded, markdown, workbooks, xml_documents
from zonekit.frames import computed_once, join_spread, latest
from zonekit.functions import keys
from zonekit.functions.columns import first_match
from zonekit.lake import Lake
from zonekit.sinks.folders import write_folder
from zonekit.sources.objects import OBJECT_ID, data_files
from zonekit.sources.records import RECORD_EXTENSIONS
from zonekit.storage import StoragePath, materialize


class Converter(NamedTuple):
    """An output extension and a function that converts file bytes to ``(text, record_count)``.

    The text is None if it would exceed the maximum object size.
    """

    extension: str
    convert: Callable[[bytes], tuple[str | None, int]]


XML = {"xml": Converter("json", xml_documents.to_json)}
WORKBOOK_CONVERTERS = {"xlsx": Converter("csv", workbooks.to_delimited)}
MARKDOWN_CONVERTERS = {"md": Converter("json", markdown.to_json_lines)}
STANDARD_CONVERTERS = XML | WORKBOOK_CONVERTERS
UNSUPPORTED = "unsupported_format"

_UPLOAD_KEY = [*OBJECT_ID, "modified_at"]
_ORIGINAL_KEY = ["bucket", "origin_key", "modified_at"]
_PRECEDENCE_COLUMNS = ["modified_at", "origin_key"]


def with_output_keys(
    files: DataFrame, converters: Mapping[str, Converter]
) -> DataFrame:
    """Add ``converted_key`` and ``archive_key``, both null if no converter supports the file."""
    key = F.col("object_key")
    new_extension = first_match(
        (F.col("extension") == extension, converter.extension)
        for extension, converter in converters.items()
    )
    return files.withColumns(
        {
            "converted_key": keys.converted_key(key, new_extension),
            "archive_key": F.when(new_extension.isNotNull(), keys.archive_key(key)),
        }
    )


def convert_files(files: DataFrame, converters: Mapping[str, Converter]) -> DataFrame:
    """Add each file's converted ``text`` and ``record_count``, or its failure ``reason``."""
    convert_fns = {
        extension: converter.convert for extension, converter in converters.items()
    }

    def convert(extension: str, content: bytes) -> tuple[str, int] | None:
        return convert_fns[extension](content) if extension in convert_fns else None

    result = decoded(
        convert, "text string, record_count bigint", "extension", "content"
    )
    failure_reasons = [
        (F.col("converted_key").isNull(), UNSUPPORTED),
        (F.col("_result").isNull(), "unreadable"),
        (F.col("_result.text").isNull(), "too_large"),
    ]
    return (
        computed_once(with_output_keys(files, converters), _result=result)
        .select("*", "_result.*", first_match(failure_reasons).alias("reason"))
        .drop("_result")
    )


class ObjectStore:
    """A view of the immutable landed objects, overlaid with conversion output.

    A converted object and the archived copy of its original are committed atomically, which also
    removes the original from the listing. A crash cannot lose a file or leave it partially moved.
    """

    def __init__(self, lake: Lake):
        self._lake = lake
        self._output = lake.screened_table("output_objects", partition_by=["state"])

    def convert(
        self,
        files: DataFrame,
        converters: Mapping[str, Converter] = STANDARD_CONVERTERS,
        *,
        only_check: Column | None = None,
    ) -> None:
        """Convert and archive unprocessed files. Files that fail are left in place.

        Files matching ``only_check`` get a dry run: failures are reported, but nothing is moved.
        """
        files = files.withColumn("origin_key", F.col("object_key"))
        if self._output.exists:
            was_unsupported = F.col("reason").eqNullSafe(UNSUPPORTED)
            is_supported = keys.extension(F.col("origin_key")).isin(*converters)
            processed = self._output.screened().filter(
                ~(was_unsupported & is_supported)
            )
            files = files.join(processed, _ORIGINAL_KEY, "left_anti")
        results = convert_files(files, converters)
        failed = F.col("reason").isNotNull()
        if only_check is not None:
            results = results.filter(failed | ~only_check)

        def build_output(state: str, key_column: str, content: Column) -> Column:
            return F.struct(
                F.lit(state).alias("state"),
                F.col(key_column).alias("object_key"),
                content.cast("binary").alias("content"),
            )

        success_outputs = F.array(
            build_output("converted", "converted_key", F.col("text")),
            build_output("archived", "archive_key", F.col("content")),
        )
        failure_outputs = F.array(build_output("untouched", "origin_key", F.lit(None)))
        objects = F.inline(F.when(failed, failure_outputs).otherwise(success_outputs))
        outputs = results.select(*_ORIGINAL_KEY, "record_count", "reason", objects)
        self._output.append(
            outputs.withColumn("size_bytes", F.length("content").cast("bigint"))
        )

    def converted(self) -> DataFrame:
        """Return the converted objects, each with the ``origin_key`` of its source file."""
        return self._output.read().filter(F.col("state") == "converted")

    def failures(self) -> DataFrame:
        """Return the files that could not be converted, with the failure ``reason``."""
        failed = self._attempts().dropna(subset="reason")
        return failed.select(*OBJECT_ID, "modified_at", "reason")

    def report(self, *extensions: str) -> DataFrame:
        """Return the conversion status and result of each upload matching ``extensions``."""
        succeeded = F.col("reason").isNull()
        origin_key = F.col("origin_key")
        attempts = self._attempts().filter(keys.extension(origin_key).isin(*extensions))
        return attempts.select(
            "bucket",
            origin_key.alias("object_key"),
            F.coalesce("reason", "state").alias("status"),
            F.when(succeeded, F.col("object_key")).alias("converted_key"),
            F.when(succeeded, keys.archive_key(origin_key)).alias("archive_key"),
            "record_count",
            F.col("content").cast("string").alias("text"),
        )

    def listing(self, *extra_columns: Column | str) -> DataFrame:
        """List all current objects with their ``state`` and ``origin_key``.

        ``extra_columns`` are evaluated at scan time, so content is only shuffled if requested. If
        several source files map to one key, the latest wins, then the greatest ``origin_key``.
        """
        columns = [*OBJECT_ID, "state", "origin_key", "modified_at", *extra_columns]
        landed_defaults = {
            "state": F.lit("untouched"),
            "origin_key": F.col("object_key"),
        }
        landed = (
            self._lake.read("lake_objects")
            .withColumns(landed_defaults)
            .select(*columns)
        )
        if not self._output.exists:
            return landed
        outputs = latest(
            self._output.read().select(*columns), OBJECT_ID, _PRECEDENCE_COLUMNS
        )
        return outputs.unionByName(
            landed.join(self._hidden(), _UPLOAD_KEY, "left_anti")
        )

    def contents(self) -> DataFrame:
        """Return the current objects that need no conversion, including their content.

        Few of these are ever replaced, so the anti-join that excludes them avoids a shuffle.
        """
        is_ready = ~keys.extension(F.col("object_key")).isin(
            *keys.CONVERTIBLE_EXTENSIONS
        )
        landed = self._lake.read("lake_objects", spread=True).filter(is_ready)
        if not self._output.exists:
            return landed
        converted = latest(self.converted(), OBJECT_ID, _PRECEDENCE_COLUMNS).select(
            *landed.columns
        )
        replaced = materialize(self._hidden().filter(is_ready))
        return converted.unionByName(landed.join(replaced, _UPLOAD_KEY, "left_anti"))

    def record_files(self) -> DataFrame:
        """Return the delimited and JSON data files, including their content."""
        return data_files(self.contents(), *RECORD_EXTENSIONS)

    def listed_records(self, tables: DataFrame) -> DataFrame:
        """Join record files to tables on location, without loading file content."""
        files = data_files(self.listing(), *RECORD_EXTENSIONS)
        return join_spread(files, tables, ["location"], ["object_key"])

    def export(self, root: StoragePath) -> None:
        """Export converted and archived objects as files under ``root`` and record any failures."""
        outcomes = write_folder(
            latest(self._output.read(), OBJECT_ID, _PRECEDENCE_COLUMNS), root
        )
        self._lake.table("export_failures").replace(outcomes.dropna(subset="error"))

    def _hidden(self) -> DataFrame:
        """Return the upload keys of landed objects that were replaced or archived."""
        outputs = self._output.read()
        landed = self._lake.read("lake_objects").select(*_UPLOAD_KEY)
        archived = self.converted().select(*_ORIGINAL_KEY).toDF(*_UPLOAD_KEY)
        return landed.join(outputs, OBJECT_ID, "left_semi").unionByName(archived)

    def _attempts(self) -> DataFrame:
        """Return one result per source file. A conversion attempt supersedes ``UNSUPPORTED``."""
        attempts = self._output.screened().filter(F.col("state") != "archived")
        if self._output.version == 1:
            return attempts
        was_unsupported = F.col("reason").eqNullSafe(UNSUPPORTED)
        supported = attempts.filter(~was_unsupported)
        unsupported = attempts.filter(was_unsupported).join(
            supported, _ORIGINAL_KEY, "left_anti"
        )
        return supported.unionByName(unsupported)
