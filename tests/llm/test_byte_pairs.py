import random
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, sorted_rows, edge_case_rows, generate_text
from zonekit.llm import jobs
from zonekit.llm.arrays import as_lists
from zonekit.llm.byte_pairs import (
    SPLIT_PATTERN,
    Vocabulary,
    build_lexicon,
    decoded,
    encode_documents,
)
from zonekit.llm.lexicon import WordEncoder


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return jobs.load_vocabulary(str(tokenizer_dir))


def encode(vocabulary: Vocabulary, texts: list[str]) -> pa.ListArray:
    return WordEncoder(vocabulary.encode_words)(
        vocabulary.split(pa.array(texts, pa.string()))
    )


def test_job_matches_tiktoken_on_edge_case_rows(spark, odd_corpus, library_encoding):
    expected = []
    for doc_id, text, *_ in edge_case_rows():
        ids = library_encoding.encode_ordinary(text or "")
        digests = (
            sha256(x.encode()).hexdigest()
            for x in (",".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *digests))
    actual = jobs.byte_pair_round_trip(spark, odd_corpus).collect()
    assert sorted_rows(actual) == sorted_rows(expected)


def test_out_of_lexicon_words_match_tiktoken(spark, vocabulary, library_encoding):
    texts = [generate_text(seed, 300) for seed in range(20)]
    df = documents(spark, enumerate(texts))
    lexicon = build_lexicon(df, vocabulary, size=50)
    assert 0 < lexicon.num_rows <= 50
    encoded_df = encode_documents(df, vocabulary, lexicon).orderBy("doc_id")
    rows = encoded_df.select(
        "token_ids", decoded("token_ids", vocabulary).cast("string")
    ).collect()
    assert rows == [(library_encoding.encode_ordinary(text), text) for text in texts]


def test_split_matches_tiktoken_for_all_unicode_letters_and_digits(
    vocabulary, library_encoding
):
    characters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    # "'s" is one token after a letter or digit; otherwise the apostrophe joins the prior character.
    texts = [f"{character}'s" for character in characters]
    actual = encode(vocabulary, texts).to_pylist()
    mismatches = [
        x for x, ids in zip(texts, actual) if ids != library_encoding.encode_ordinary(x)
    ]
    assert len(mismatches) == 0


@settings(max_examples=300)
@given(st.lists(st.text() | st.text(" \n\t\x1c\x85\xa0\u1680\u2003\u3000'sdlt1aéж.")))
def test_arbitrary_text_matches_tiktoken_and_round_trips(
    vocabulary, library_encoding, texts
):
    ids = encode(vocabulary, texts)
    assert ids.to_pylist() == list(map(library_encoding.encode_ordinary, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=400)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.lists(st.text("ab", max_size=30), max_size=8),
)
def test_arbitrary_merge_ranks_match_tiktoken(merged_tokens, texts):
    tokens = [
        *(bytes([value]) for value in range(256)),
        *map(str.encode, merged_tokens),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "any", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    expected = list(map(reference.encode_ordinary, texts))
    assert encode(Vocabulary(ranks, ".+"), texts).to_pylist() == expected


def test_splitting_distinct_segments_matches_full_text_regex(vocabulary):
    rng = random.Random(0)
    alphabet = "    \n\t\x1c\x85\xa0\u1680\u2003\u3000'sl1aéж.—"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(30_000)]
    words = vocabulary.split(pa.array(texts))
    actual = as_lists(words.distinct.take(words.codes), words.counts).to_pylist()
    assert actual == list(map(regex.compile(SPLIT_PATTERN).findall, texts))


def test_unknown_token_ids_decode_to_null(vocabulary):
    ids = pa.array([None, [], [64, 65], [-1], [10**6], [None]], pa.list_(pa.int32()))
    assert vocabulary.decode(ids).to_pylist() == [None, b"", b"ab", None, None, None]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
