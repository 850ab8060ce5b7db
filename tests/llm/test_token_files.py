import zlib
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, sorted_rows, edge_case_rows, generate_text
from zonekit.llm import jobs
from zonekit.llm.token_files import (
    CorruptTokenFileError,
    TokenFile,
    read_token_files,
    write_token_files,
)
from zonekit.llm.tokenizing import FileTokenizer
from zonekit.storage import StoragePath

TEXTS = {doc_id: generate_text(doc_id, 40) for doc_id in range(-30, 300, 3)}
WIDE_END_ID = 70_000
BOUNDARY_FRAGMENTS = [" ", "\n", "'s", "\u0301", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / jobs.WORD_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def by_word(tokenizer_dir):
    path = tokenizer_dir / jobs.WORD_TOKENIZER_FILE
    return FileTokenizer(path, drops_white_space=True).encoder()


@pytest.fixture(scope="module")
def written(spark, tokenizer_dir, tmp_path_factory):
    """Write several 32-bit token files and return their directory and the token IDs by document."""
    output_dir = tmp_path_factory.mktemp("tokens") / "a b%20c"
    path = tokenizer_dir / "byte_bpe_50k.json"
    docs_df = documents(spark, reversed(TEXTS.items()))
    write_token_files(
        docs_df,
        FileTokenizer(path),
        StoragePath(spark, str(output_dir)),
        WIDE_END_ID,
        25,
    )
    encodings = Tokenizer.from_file(str(path)).encode_batch(list(TEXTS.values()))
    return output_dir, {
        doc_id: [*x.ids, WIDE_END_ID] for doc_id, x in zip(TEXTS, encodings)
    }


def test_job_writes_edge_case_rows_in_doc_id_order(spark, odd_corpus, library):
    rows = jobs.token_file_round_trip(spark, odd_corpus).orderBy("start").collect()
    expected = []
    for doc_id, text, *_ in edge_case_rows():
        token_ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
    assert sorted_rows(
        (r.doc_id, r.n_tokens, r.ids_crc32) for r in rows
    ) == sorted_rows(expected)
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(row.doc_id for row in rows[1:]),
    ]


def test_reads_all_or_selected_documents_from_multiple_files(spark, written):
    output_dir, token_ids = written
    offsets = accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (i, start, len(token_ids[i]), token_ids[i])
        for i, start in zip(token_ids, offsets)
    ]
    assert (
        sorted(read_token_files(StoragePath(spark, str(output_dir))).collect())
        == expected
    )
    requested_ids = [-30, 150, 150, 151, 297, 999, None]
    requested_df = spark.createDataFrame(
        [(doc_id,) for doc_id in requested_ids], "doc_id long"
    )
    actual = read_token_files(
        StoragePath(spark, str(output_dir)), requested_df
    ).collect()
    assert sorted(actual) == [row for row in expected if row[0] in requested_ids]


def test_standard_zstd_decoder_returns_raw_token_ids(written):
    output_dir, token_ids = written
    files = sorted(output_dir.glob("*.zst"))
    decoder = zstandard.ZstdDecompressor()
    raw = b"".join(decoder.stream_reader(file.read_bytes()).readall() for file in files)
    assert len(files) == 5 and np.frombuffer(raw, "<u4").tolist() == sum(
        token_ids.values(), []
    )


def test_corruption_is_detected_and_isolated_to_affected_frame(written):
    output_dir, token_ids = written
    content = min(output_dir.glob("*.zst")).read_bytes()
    # Deliberately corrupt the file: flip a bit in the first frame, then test truncated copies.
    file = TokenFile(
        pa.BufferReader(content[:60] + bytes([content[60] ^ 1]) + content[61:])
    )
    assert file.read([1]).tolist() == token_ids[-27]
    with pytest.raises(CorruptTokenFileError, match="frame 0"):
        file.read([0])
    for truncated in (content[:-1], content[1:], b""):
        with pytest.raises(CorruptTokenFileError, match="seek table"):
            TokenFile(pa.BufferReader(truncated))


def test_writes_empty_input_and_rejects_existing_output(spark, tokenizer_dir, tmp_path):
    tokenizer = FileTokenizer(tokenizer_dir / jobs.WORD_TOKENIZER_FILE)
    output_dir = StoragePath(spark, str(tmp_path))
    write_token_files(documents(spark, []), tokenizer, output_dir, 2)
    assert read_token_files(output_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "a")]), tokenizer, output_dir, 2)


@settings(max_examples=200)
@given(st.lists(st.lists(st.text() | st.sampled_from(BOUNDARY_FRAGMENTS))))
def test_per_word_encoding_matches_reference_tokenizer(library, by_word, fragments):
    texts = list(map("".join, fragments))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert by_word(pa.array(texts, pa.string())).to_pylist() == expected


def test_uncached_words_are_encoded_in_one_call(tokenizer_dir, library, monkeypatch):
    tokenizer = FileTokenizer(
        tokenizer_dir / jobs.WORD_TOKENIZER_FILE, drops_white_space=True
    )
    spy = Mock(wraps=library)
    monkeypatch.setattr(tokenizer, "_load", lambda: spy)
    words = [
        "e\u0301e\u0301",
        "\u00a0",
        "İİİ",
        "\u0344x",
        "😀's",
        "a<|endoftext|>",
        "\u2003",
    ]
    actual = tokenizer.encoder()(pa.array(words)).to_pylist()
    assert actual == [
        library.encode(word, add_special_tokens=False).ids for word in words
    ]
    spy.encode.assert_called_once_with(" ".join(words), add_special_tokens=False)
