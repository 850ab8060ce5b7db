"""Helpers for document DataFrames, which have nullable ``doc_id`` and ``text`` columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.frames import computed_once, shuffle_join
from zonekit.storage import StoragePath

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Spark's minimum input split size: a scan gets at most one task per this many bytes.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if it is too small to split across all cores."""
    path = StoragePath(spark, str(data_dir)) / f"{name}.parquet"
    df = spark.read.parquet(str(path))
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(cores) if path.size() < cores * _MIN_SPLIT_BYTES else df


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (with nulls as empty strings) and any extra columns."""
    return documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def text_hash() -> Column:
    """Hash the text to distinguish documents with a null or duplicate ``doc_id``."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def join_documents(
    documents: DataFrame, join_key: Column, decisions: DataFrame
) -> DataFrame:
    """Join each decision on ``key`` to one deduplicated ``document`` struct of all columns."""
    # Join on strings, or Spark would cast one struct to the other's type and shuffle the text twice.
    documents_df = documents.select(
        join_key.cast("string").alias("key"), F.struct("*").alias("document")
    )
    decisions_df = decisions.withColumn("key", F.col("key").cast("string"))
    return shuffle_join(documents_df.dropDuplicates(["key"]), decisions_df, ["key"])


def filter_documents(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``verdicts``, with all their columns.

    The result is deduplicated by id and text.
    """
    kept_keys = (
        verdicts.filter("kept")
        .select(F.struct("doc_id", "text_hash").alias("key"))
        .distinct()
    )
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_hash())
    return join_documents(documents, join_key, kept_keys).select("document.*")


def replace_texts(df: DataFrame, new_text: Column) -> DataFrame:
    """Flatten the ``document`` struct, replacing its text wherever ``new_text`` is not null.

    If the documents have an ``n_chars`` column, it is recomputed for the updated rows.
    """
    schema = df.schema["document"].dataType
    updates = {"text": F.col("new_text")}
    if "n_chars" in schema.names:
        updates["n_chars"] = F.length("new_text")
    document = F.col("document")
    for name, value in updates.items():
        document = document.withField(name, F.coalesce(value, F.col("document")[name]))
    return (
        computed_once(df, new_text=new_text)
        .select(document.alias("changed"))
        .select("changed.*")
    )
