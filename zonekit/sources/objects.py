"""Derive metadata for stored objects from their bucket and key."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.frames import join_null_safe
from zonekit.functions import keys
from zonekit.functions.columns import built_once, first_match

OBJECT_ID = ["bucket", "object_key"]


def with_key_parts(objects: DataFrame) -> DataFrame:
    """Add the tenant, object key components, dataset location and ingestion route."""
    return objects.withColumns(_key_parts())


@built_once
def _key_parts() -> Mapping[str, Column]:
    bucket, key = F.col("bucket"), F.col("object_key")
    in_dataset = _in_dataset(key)
    return {
        "tenant": keys.tenant(bucket),
        "source_name": F.when(in_dataset, F.substring_index(key, "/", 1)),
        "dataset": F.when(in_dataset, keys.file_name(F.substring_index(key, "/", 2))),
        "file_name": keys.file_name(key),
        "extension": keys.extension(key),
        "location": keys.location(bucket, key),
        "partition_folders": keys.partition_folders(key),
        "route": route(key),
    }


def _in_dataset(key: Column) -> Column:
    return F.substring_index(key, "/", 2) != key


def route(key: Column) -> Column:
    """Return an object's ingestion route. Any folder containing a dot is a control folder."""
    folder = keys.folder(key)
    name = keys.file_name(key)
    control_route = first_match(
        [
            (name.contains(keys.POLICY_FILE_NAME), keys.ROUTE_ACCESS_CONTROL),
            (name.contains(keys.CLEANUP_FILE_NAME), keys.ROUTE_PURGE),
        ],
        keys.ROUTE_IGNORE,
    )
    return first_match(
        [
            (folder.contains(keys.ARCHIVE_SUFFIX), keys.ROUTE_IGNORE),
            (folder.contains("."), control_route),
            (~_in_dataset(key) | (name == ""), keys.ROUTE_IGNORE),
            (
                keys.extension(key).isin(*keys.CONVERTIBLE_EXTENSIONS),
                keys.ROUTE_CONVERT,
            ),
        ],
        keys.ROUTE_REGISTER,
    )


def is_data_route(object_route: Column) -> Column:
    return object_route.isin(keys.ROUTE_CONVERT, keys.ROUTE_REGISTER)


def data_files(objects: DataFrame, *extensions: str) -> DataFrame:
    """Return dataset files with their key components, optionally filtered by extension."""
    files = with_key_parts(objects).filter(is_data_route(F.col("route")))
    return files.filter(F.col("extension").isin(*extensions)) if extensions else files


def registrable_files(objects: DataFrame) -> DataFrame:
    """Return the data files that can be registered in the catalog without conversion."""
    return with_key_parts(objects).filter(F.col("route") == keys.ROUTE_REGISTER)


def filter_by_dataset(objects: DataFrame, source: str, dataset: str) -> DataFrame:
    """Filter to one dataset folder in any bucket, using a predicate that is pushed down."""
    return objects.filter(F.col("object_key").startswith(f"{source}/{dataset}/"))


def filter_by_dataset_locations(files: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return the files whose location matches one of the datasets."""
    return join_null_safe(files, datasets.select("location"), ["location"], "left_semi")


def with_content(listing: DataFrame, objects: DataFrame) -> DataFrame:
    """Join the listed objects to their content.

    Filtering the listing first and joining last shuffles the content at most once, on a join key
    that large datasets cannot skew.
    """
    return objects.select(*OBJECT_ID, "content").join(
        listing.drop("content"), OBJECT_ID
    )


def partition_names() -> Column:
    return F.transform("partition_folders", keys.partition_name)


def partition_values() -> Column:
    return F.transform("partition_folders", keys.partition_value)


def partition_path() -> Column:
    """Return a file's slash-separated partition folders, or an empty string if it has none."""
    return F.array_join("partition_folders", "/")
