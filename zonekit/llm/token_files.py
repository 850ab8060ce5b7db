"""Store token IDs in seekable Zstandard files with random access to individual documents.

Files follow the Zstandard seekable format, so ``zstd -d`` yields the raw token IDs. Each contains:

- one independent frame per document, with its token IDs as 2- or 4-byte little-endian integers;
- a skippable frame with that byte width, the number of null document IDs, and the document IDs;
- the seek table: each frame's sizes and the low 32 bits of the XXH64 of its content.

A directory holds files range-partitioned by ascending ``doc_id``, plus a Parquet ``manifest`` table
with one row per file. The manifest is written last and is the source of truth for readers.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from zonekit.frames import get_shuffle_partitions
from zonekit.llm import arrays
from zonekit.llm.documents import select_texts
from zonekit.llm.tokenizing import FileTokenizer
from zonekit.storage import StoragePath
from zonekit.task_files import create_file, open_file

FILE_DOCUMENTS = 16_384

# Magic numbers, checksum flag and binary layouts of the Zstandard seekable format.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = "<II"
_FOOTER = "<IBI"
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])

_MANIFEST_SCHEMA = pa.schema(
    {
        "file_no": pa.int32(),
        "last_doc_id": pa.int64(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


class CorruptTokenFileError(ValueError):
    """Raised when a token file fails an integrity check."""


class TokenFile:
    """A token file reader that loads the seek table and index up front and documents on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = max(0, file.size() - struct.calcsize(_FOOTER))
        footer = file.read_at(file.size() - footer_offset, footer_offset)
        num_frames, _, magic = struct.unpack(
            _FOOTER, footer.ljust(struct.calcsize(_FOOTER))
        )
        table_size = num_frames * _SEEK_ENTRY_DTYPE.itemsize
        if magic != _FOOTER_MAGIC or not 0 < table_size < footer_offset:
            raise CorruptTokenFileError("the file doesn't end in a seek table")
        self._entries = np.frombuffer(
            file.read_at(table_size, footer_offset - table_size), _SEEK_ENTRY_DTYPE
        )
        self._offsets = arrays.offsets(self._entries["stored"])
        if (
            self._offsets[-1] + struct.calcsize(_SKIPPABLE_HEADER) + table_size
            != footer_offset
        ):
            raise CorruptTokenFileError(
                "the seek table doesn't add up to the size of the file"
            )
        index = np.frombuffer(
            self._frame(num_frames - 1)[struct.calcsize(_SKIPPABLE_HEADER) :], "<i8"
        )
        self._width = int(index[0])
        self._nameless = int(index[1])
        self._ids = index[2:]
        self.counts = self._entries["size"][:-1].astype(np.int64) // self._width

    def doc_ids(self, positions: np.ndarray) -> pa.Array:
        """Return the IDs of the documents at the given positions in the file."""
        return pa.array(self._ids[positions], mask=positions < self._nameless)

    def places_of(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return the positions of the documents with the given IDs."""
        return self._nameless + np.flatnonzero(
            np.isin(self._ids[self._nameless :], doc_ids)
        )

    def read(self, positions: Iterable[int]) -> np.ndarray:
        """Return the concatenated token IDs of the given documents, verifying frame checksums."""
        decompressor = zstandard.ZstdDecompressor()
        contents = []
        for position in positions:
            try:
                contents.append(decompressor.decompress(self._frame(position)))
            except zstandard.ZstdError as error:
                raise CorruptTokenFileError(
                    f"frame {position} can't be decompressed"
                ) from error
            if _checksum(contents[-1]) != self._entries["checksum"][position]:
                raise CorruptTokenFileError(
                    f"frame {position} doesn't match its checksum"
                )
        return np.frombuffer(b"".join(contents), f"<u{self._width}")

    def _frame(self, position: int) -> bytes:
        return self._file.read_at(
            int(self._entries["stored"][position]), int(self._offsets[position])
        )


def write_token_files(
    documents: DataFrame,
    tokenizer: FileTokenizer,
    directory: StoragePath,
    eos_token_id: int,
    docs_per_file: int = FILE_DOCUMENTS,
) -> None:
    """Tokenize each text, append ``eos_token_id``, and write the IDs in ascending ``doc_id`` order.

    Compression runs map-side, so frames are shuffled instead of text. Null text is treated as
    empty. Every row is written as a document, with null IDs first and ties broken by checksum.
    Raises ``FileExistsError`` if the directory already has a manifest.
    """
    if directory.glob("manifest/_SUCCESS"):
        raise FileExistsError(f"{directory} already holds token files")
    texts = select_texts(documents)
    base_uri = str(directory.qualified())
    token_dtype = np.dtype(
        "<u2" if max(tokenizer.largest_id, eos_token_id) < 1 << 16 else "<u4"
    )
    boundaries = _cuts(texts, docs_per_file)

    def tokenize_and_compress(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        compressor = zstandard.ZstdCompressor()
        for batch in arrays.slice_batches(batches, "text"):
            token_ids = encode(batch["text"])
            counts = arrays.row_lengths(token_ids)
            ids_with_eos = np.insert(
                token_ids.flatten().to_numpy().astype(token_dtype),
                counts.cumsum(),
                eos_token_id,
            )
            contents = arrays.as_binary(ids_with_eos, counts + 1).to_pylist()
            doc_ids = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
            columns = {
                "file_no": np.searchsorted(boundaries, doc_ids).astype(np.int32),
                "doc_id": batch["doc_id"],
                "n_tokens": counts + 1,
                "checksum": list(map(_checksum, contents)),
                "frame": list(map(compressor.compress, contents)),
            }
            yield pa.record_batch(columns)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = (
            row
            for batch in arrays.slice_batches(batches, "frame")
            for row in batch.to_pylist()
        )
        for file_no, file_frames in groupby(frames, itemgetter("file_no")):
            summary = _write_file(
                _file_uri(base_uri, file_no), file_frames, token_dtype.itemsize
            )
            yield pa.RecordBatch.from_pylist(
                [{"file_no": file_no, **summary}], _MANIFEST_SCHEMA
            )

    schema = "file_no int, doc_id long, n_tokens long, checksum long, frame binary"
    manifest = (
        texts.mapInArrow(tokenize_and_compress, schema)
        .repartitionById(len(boundaries) + 1, "file_no")
        .sortWithinPartitions("doc_id", "checksum", "n_tokens")
        .mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )
    start = F.sum("n_tokens").over(Window.orderBy("file_no")) - F.col("n_tokens")
    manifest.withColumn("start", start).write.mode("append").parquet(
        str(directory / "manifest")
    )


def read_token_files(
    directory: StoragePath,
    requested_docs: DataFrame | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` from a directory.

    ``start`` is the document's global token offset. If ``requested_docs`` is given, only frames
    matching its ``doc_id`` values are read. ``packed`` returns token IDs as binary little-endian
    32-bit integers instead of an array. A corrupt frame fails the read.
    """
    spark = directory.spark
    base_uri = str(directory.qualified())
    manifest = spark.read.parquet(str(directory / "manifest"))
    ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id long, start long, n_tokens long, token_ids {ids_type}"

    def read_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(base_uri, entry, None, packed)

    if requested_docs is None:
        return manifest.repartition(get_shuffle_partitions(spark)).mapInArrow(
            read_all, schema
        )
    entries = manifest.where("last_doc_id IS NOT NULL").toArrow().sort_by("file_no")

    def read_requested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            file_indices = np.unique(
                np.searchsorted(entries["last_doc_id"].to_numpy(), doc_ids)
            )
            for entry in entries.take(
                file_indices[file_indices < len(entries)]
            ).to_pylist():
                yield from _read_file(base_uri, entry, doc_ids, packed)

    doc_ids = requested_docs.select(F.col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.orderBy("doc_id").mapInArrow(read_requested, schema)


def _cuts(df: DataFrame, docs_per_file: int) -> np.ndarray:
    """Estimate the upper ``doc_id`` bound of every file except the last.

    Approximation error affects only file sizes.
    """
    num_files = -(-df.count() // docs_per_file)
    if num_files <= 1:
        return np.empty(0, np.int64)
    quantiles = F.from_json(
        F.lit(str([i / num_files for i in range(1, num_files)])), "array<double>"
    )
    boundaries = df.agg(
        F.percentile_approx("doc_id", quantiles, max(1_000, 4 * num_files))
    ).first()[0]
    return np.unique(np.array(boundaries or [], np.int64))


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _file_uri(base_uri: str, file_no: int) -> str:
    return f"{base_uri}/tokens-{file_no:08d}.zst"


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def _write_file(uri: str, frames: Iterable[dict], byte_width: int) -> dict:
    doc_ids, entries = [], []
    with create_file(uri) as file:
        for row in frames:
            file.write(row["frame"])
            doc_ids.append(row["doc_id"])
            entries.append(
                (len(row["frame"]), row["n_tokens"] * byte_width, row["checksum"])
            )
        index = [byte_width, doc_ids.count(None), *(doc_id or 0 for doc_id in doc_ids)]
        index_frame = _build_skippable_frame(
            _INDEX_MAGIC, np.array(index, "<i8").tobytes()
        )
        seek_table = np.array(
            [*entries, (len(index_frame), 0, _checksum(b""))], _SEEK_ENTRY_DTYPE
        )
        footer = struct.pack(_FOOTER, len(seek_table), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        file.write(
            index_frame
            + _build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table.tobytes() + footer)
        )
    num_tokens = int(seek_table["size"].sum(dtype=np.int64)) // byte_width
    return {
        "last_doc_id": doc_ids[-1],
        "n_documents": len(doc_ids),
        "n_tokens": num_tokens,
    }


def _read_file(
    base_uri: str, entry: dict, doc_ids: np.ndarray | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    with open_file(_file_uri(base_uri, entry["file_no"])) as stream:
        reader = TokenFile(stream)
        starts = entry["start"] + arrays.offsets(reader.counts)
        positions = (
            np.arange(len(reader.counts))
            if doc_ids is None
            else reader.places_of(doc_ids)
        )
        for batch_slice in arrays.slices_by_size(4 * reader.counts[positions]):
            batch_positions = positions[batch_slice]
            token_ids, counts = (
                reader.read(batch_positions).astype("<i4"),
                reader.counts[batch_positions],
            )
            columns = {
                "doc_id": reader.doc_ids(batch_positions),
                "start": starts[batch_positions],
                "n_tokens": counts,
                "token_ids": (arrays.as_binary if packed else arrays.as_lists)(
                    token_ids, counts
                ),
            }
            yield pa.record_batch(columns)
