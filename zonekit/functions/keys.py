"""Parse S3 bucket names and object keys. Keys have the form ``source/dataset/[folders/]name``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Data lake naming conventions.
TENANT_SEPARATOR = "-s3-"
ARCHIVE_SUFFIX = "-gen-raw"
POLICY_FILE_NAME = "access-config.txt"
CLEANUP_FILE_NAME = "cleanup.txt"
CONVERTIBLE_EXTENSIONS = ("xml", "xls", "xlsx", "md")
SCHEME = "s3://"

# Routing targets for objects.
ROUTE_ACCESS_CONTROL = "access-control"
ROUTE_PURGE = "metadata-purger"
ROUTE_CONVERT = "convert"
ROUTE_REGISTER = "metadata-generate"
ROUTE_IGNORE = "none"


def tenant(bucket: Column) -> Column:
    return F.substring_index(bucket, TENANT_SEPARATOR, 1)


def file_name(key: Column) -> Column:
    return F.substring_index(key, "/", -1)


def folder(key: Column) -> Column:
    """Return the prefix before the last slash, or an empty string if there is no slash."""
    return F.left(key, F.length(key) - F.length(file_name(key)) - 1)


def extension(key: Column) -> Column:
    """Return the file extension, or the whole file name if it has no dot, in lowercase."""
    return F.lower(F.substring_index(file_name(key), ".", -1))


def address(bucket: Column, key: Column) -> Column:
    return F.concat(F.lit(SCHEME), bucket, F.lit("/"), key)


def location(bucket: Column, key: Column) -> Column:
    """Return the S3 URI of the key's dataset folder."""
    return F.concat(address(bucket, F.substring_index(key, "/", 2)), F.lit("/"))


def partition_folders(key: Column) -> Column:
    """Return the path segments between the dataset folder and the file name."""
    segments = F.split(key, "/")
    return F.slice(segments, 3, F.greatest(F.size(segments) - 3, F.lit(0)))


def partition_name(segment: Column, position: Column) -> Column:
    """Return the text before the first ``=``, or ``partition_<position>`` if there is no ``=``."""
    default_name = F.concat(F.lit("partition_"), position.cast("string"))
    return F.when(segment.contains("="), F.substring_index(segment, "=", 1)).otherwise(
        default_name
    )


def partition_value(segment: Column) -> Column:
    """Return the text after the first ``=``, or the whole segment if that is empty or missing."""
    value = F.substr(segment, F.instr(segment, "=") + 1)
    return F.coalesce(F.nullif(value, F.lit("")), segment)


def table_name(dataset: Column) -> Column:
    return F.translate(dataset, "-", "_")


def database_name(prefix: Column, tenant_name: Column) -> Column:
    return F.concat(
        prefix, F.lit("_"), F.translate(tenant_name, "-_", ""), F.lit("_raw")
    )


def crawler_name(
    tenant_name: Column, source: Column, dataset: Column, environment: str
) -> Column:
    return F.concat_ws(
        "-", tenant_name, source, dataset, F.lit(f"raw-crawler-{environment}")
    )


def converted_key(key: Column, new_extension: Column) -> Column:
    """Replace only the last extension, so ``a.v1.xml`` and ``a.v2.xml`` don't collide."""
    old_extension = F.substring_index(file_name(key), ".", -1)
    return F.concat(F.left(key, F.length(key) - F.length(old_extension)), new_extension)


def archive_key(key: Column) -> Column:
    """Return the key under the dataset's archive folder, where no job reprocesses the object."""
    dataset_folder = F.substring_index(key, "/", 2)
    subpath = F.substr(key, F.length(dataset_folder) + 1)
    return F.concat(dataset_folder, F.lit(ARCHIVE_SUFFIX), subpath)


def decode_key(encoded: Column) -> Column:
    """URL-decode a key from a message, preserving any ``%`` not followed by two hex digits."""
    return F.url_decode(F.regexp_replace(encoded, "%(?![0-9A-Fa-f]{2})", "%25"))


def encode_key(key: Column) -> Column:
    """URL-encode a key for a message, leaving only letters, digits and ``- _ . /`` unescaped."""
    with_slashes = F.replace(F.url_encode(key), F.lit("%2F"), F.lit("/"))
    return F.replace(with_slashes, F.lit("*"), F.lit("%2A"))
