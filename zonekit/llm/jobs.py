"""Jobs that run the operators on a corpus directory, each returning a compact report.

The directory holds the ``documents``, ``embeddings``, ``pages`` and ``conversations`` Parquet
tables. Vocabulary files are read from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR``
environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.llm import byte_pairs, chat, neighbours, secret_scan, token_files, warc
from zonekit.llm.documents import read_table
from zonekit.llm.language_model import score_documents
from zonekit.llm.mixing import MixSettings, Mixture, round_robin_weights
from zonekit.llm.quality import evaluate_quality
from zonekit.llm.simhash import group_near_duplicates
from zonekit.llm.tokenizing import FileTokenizer
from zonekit.storage import StoragePath, materialize, new_scratch_folder

BYTE_PAIR_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = MixSettings(share=1.5, most_epochs=2.0)

# DuckDB SQL equivalent of archive_round_trip. Every five hex digits map to four base32 digits.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
captures AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS hex_digest,
        max(page_id) OVER (PARTITION BY payload) AS original
    FROM payloads
)
SELECT page_id, payload_bytes,
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', 1 + (
            (('0x' || substr(hex_digest, 1 + place // 4 * 5, 5))::INT >> (15 - place % 4 * 5)) & 31
        ), 1)
        FOR place IN range(32)
    ], '') AS payload_digest,
    if(page_id IS NOT DISTINCT FROM original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM captures
"""


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 10 nearest neighbours for each id divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = materialize(neighbours.build_index(embeddings))
    return neighbours.search_index(index, embeddings.filter("vec_id % 100 = 0"), k=10)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    verdicts = evaluate_quality(read_table(spark, data_dir, "documents"))
    return verdicts.select("doc_id", *metric_cols, "base_failed", "kept", "distance")


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded bytes."""
    documents = read_table(spark, data_dir, "documents")
    vocabulary = load_vocabulary(tokenizer_dir)
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return byte_pairs.encode_documents(documents, vocabulary, decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and return digests of the turns and loss text."""
    chat_format = chat.instruction_format()
    return chat.summarize_formatted(
        chat.format_conversations(turns, chat_format), chat_format
    )


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chat format round-trip digests for the ``conversations`` table."""
    return chat_round_trip(read_table(spark, data_dir, "conversations"))


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report the number of words used from each document."""
    return mix_sources(read_table(spark, data_dir, "documents")).usage()


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end`` and summarize known-pattern matches."""
    kinds = [pattern.kind for pattern in secret_scan.PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(formatted, ",")

    rules = secret_scan.ScanRules(whole_matches=True)
    return secret_scan.find_secrets(
        read_table(spark, data_dir, "documents"), rules
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back, and return their offsets and CRCs."""
    path = _resolve_tokenizer_file(tokenizer_dir, WORD_TOKENIZER_FILE)
    tokenizer = FileTokenizer(path, drops_white_space=True)
    output_dir = _resolve_export_dir(spark, export_dir)
    documents = read_table(spark, data_dir, "documents")
    token_files.write_token_files(documents, tokenizer, output_dir, END_OF_DOCUMENT_ID)
    tokens_df = token_files.read_token_files(output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and map it to the first document in its near-duplicate group."""
    return group_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back each record's metadata."""
    output_dir = _resolve_export_dir(spark, export_dir)
    warc.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    return warc.resolve_revisits(warc.read_archives(output_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model with one seventh of the documents held out, then score them all."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(read_table(spark, data_dir, "documents"), held_out)


def mix_sources(documents: DataFrame) -> Mixture:
    """Build a mixture 1.5 times the size of the corpus, capped at two epochs per source."""
    return Mixture(documents, round_robin_weights(SOURCE_WEIGHTS), MIX_SETTINGS)


def load_vocabulary(tokenizer_dir: str | None = None) -> byte_pairs.Vocabulary:
    """Load the multilingual byte-level BPE vocabulary."""
    return byte_pairs.Vocabulary.from_file(
        _resolve_tokenizer_file(tokenizer_dir, BYTE_PAIR_FILE)
    )


def _resolve_tokenizer_file(tokenizer_dir: str | None, name: str) -> Path:
    if base_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR"):
        return Path(base_dir, name)
    raise ValueError(f"pass the folder that holds {name}, or name it in TOKENIZER_DIR")


def _resolve_export_dir(spark: SparkSession, export_dir: str | None) -> StoragePath:
    return (
        StoragePath(spark, str(export_dir)) if export_dir else new_scratch_folder(spark)
    )
