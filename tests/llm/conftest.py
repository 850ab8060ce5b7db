import base64
import os
from pathlib import Path

import pytest
import tiktoken

from tests.llm.support import documents, edge_case_rows, with_conflicting_columns
from zonekit.llm.byte_pairs import SPLIT_PATTERN
from zonekit.llm.jobs import BYTE_PAIR_FILE


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of vocabulary files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def library_encoding(tokenizer_dir):
    lines = map(bytes.split, (tokenizer_dir / BYTE_PAIR_FILE).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    """Write edge-case documents with extra, conflicting columns and return the corpus directory."""
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    df = with_conflicting_columns(documents(spark, edge_case_rows()))
    df.write.parquet(str(corpus_dir / "documents.parquet"))
    return str(corpus_dir)
