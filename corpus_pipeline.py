"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All but
the last preserve the input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.llm.byte_pairs import encode_documents
from zonekit.llm.documents import filter_documents, read_table
from zonekit.llm.jobs import load_vocabulary, mix_sources
from zonekit.llm.quality import evaluate_quality
from zonekit.llm.secret_scan import redact_secrets
from zonekit.llm.simhash import group_near_duplicates
from zonekit.storage import materialize


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null, short, repetitive and outlier texts, and deduplicate repeated rows."""
    return filter_documents(docs, evaluate_quality(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ID in each group (nulls last)."""
    return filter_documents(
        docs, group_near_duplicates(docs, shingle_words=3, distance=3)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping rows. Nulls and texts with no secrets are unchanged."""
    return redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to meet each source's target. Drop any with no words."""
    return mix_sources(docs).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs (none for null text) and the SHA-256 of the decoded text."""
    return encode_documents(docs, load_vocabulary(), decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_weights),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
