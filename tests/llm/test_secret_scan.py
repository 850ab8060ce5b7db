"""All credentials in these tests are fake and grant no access."""

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    sorted_rows,
    edge_case_rows,
    with_conflicting_columns,
)
from zonekit.llm import jobs
from zonekit.llm.secret_scan import (
    CLASSES,
    find_secrets,
    max_window_entropy,
    redact_secrets,
)

HEX_SECRET = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
HIGH_ENTROPY_SECRET = "q7Zp2LmX9vKd4RtYb8WnC3hJ"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
ASSIGNMENT_PATTERN += "([A-Za-z0-9+/_.=-]+)"
SECRET_PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]
FRAGMENTS = [
    "token",
    "API_Key",
    "paſſwd",
    "secret'",
    "=",
    " : ",
    '"',
    " ",
    "\n",
    "😀",
    "\ufeff",
]
FRAGMENTS += [
    "AKIA",
    "QWERTZ123456",
    HEX_SECRET[:16],
    HEX_SECRET,
    HEX_SECRET.upper(),
    HIGH_ENTROPY_SECRET,
    "short",
    ".",
    "token=",
]


def expected_pattern_spans(text: str | None) -> list[str]:
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


@pytest.fixture(scope="module")
def jumbled():
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(400)]
    return list(enumerate([*texts, f"é token={HEX_SECRET} " * 1_000]))


def test_job_matches_reference_regexes(spark, tmp_path, jumbled):
    rows = [*jumbled, *(row[:2] for row in edge_case_rows())]
    docs_df = with_conflicting_columns(documents(spark, rows))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        spans = expected_pattern_spans(text)
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in SECRET_PATTERNS
        ]
        expected.append(
            (doc_id, *counts, sha256(",".join(spans).encode()).hexdigest(), spans)
        )
    actual = [
        (*row[:5], re.findall(r"\b(?:assign|access|hex):\d+:\d+", row.spans))
        for row in jobs.secret_findings(spark, str(tmp_path)).collect()
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


def test_assignment_span_includes_key_but_only_value_is_redacted(spark, tmp_path):
    docs_df = documents(spark, [(1, f"😀 Token = '{HEX_SECRET}' password=short")])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = jobs.secret_findings(spark, str(tmp_path)).first()
    assert actual[:5] == (1, 1, 0, 1, sha256(b"assign:2:51,hex:11:51").hexdigest())
    assert (
        redact_secrets(docs_df).first().text == "😀 Token = '[SECRET]' password=short"
    )


def test_redaction_merges_contiguous_spans_and_preserves_other_text(spark, jumbled):
    rows = [*jumbled, (-1, None), (-2, "")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    spans = dict(find_secrets(docs_df).collect())
    redacted_df = redact_secrets(docs_df, mask="█")
    assert redacted_df.dtypes == docs_df.dtypes
    actual = {row.doc_id: (row.text, row.n_chars) for row in redacted_df.collect()}
    assert actual.pop(-1) == (None, None)
    for doc_id, (masked, length) in actual.items():
        secret_offsets = {
            i for span in spans[doc_id] for i in range(span.start, span.end)
        }
        marked = "".join(
            "█" if i in secret_offsets else c for i, c in enumerate(dict(rows)[doc_id])
        )
        assert masked == re.sub("█+", "█", marked) and length == len(masked)


def test_entropy_scan_flags_random_strings_but_not_allowlisted_or_low_entropy_ones(
    spark,
):
    secrets = {
        HIGH_ENTROPY_SECRET: "entropy_base64",
        "z" * 200 + HIGH_ENTROPY_SECRET + "z" * 200: "entropy_base64",
        "1A2B3C4D5E6F7A8B1A2B3C4D5E6F7A8B": "entropy_hex",
    }
    non_secrets = [
        "A1" * 30,
        "verkehrsministerium2024",
        "Donaudampfschifffahrtsgesellschaftskapitaenwitwe",
        "docs/quick-brown-fox/jumps_over/2024",
        "QuickBrownFoxJumpsOverLazyDogs",
        "0f1e2d3c-4b5a-6978-8796-a5b4c3d2e1f0",
        HIGH_ENTROPY_SECRET + "EXAMPLEKEY",
    ]
    texts = [f"😀 {candidate} ." for candidate in (*secrets, *non_secrets)]
    findings = find_secrets(documents(spark, enumerate(texts))).collect()
    spans = {
        texts[row.doc_id][s.start : s.end]: s.kind
        for row in findings
        for s in row.secrets
    }
    assert spans == secrets


def test_false_negative_rate_is_low_for_small_alphabet_keys(spark):
    rng, keys_per_case = random.Random(2), 400
    cases = [
        (letters + digits, length)
        for letters in (string.ascii_lowercase, string.ascii_uppercase)
        for digits in (string.digits, "234567")
        for length in (20, 32)
    ]
    keys = [
        (case, "".join(rng.choices(alphabet, k=length)))
        for case, (alphabet, length) in enumerate(cases)
        for _ in range(keys_per_case)
    ]
    redacted = redact_secrets(documents(spark, keys)).collect()
    false_negatives = Counter(
        cases[row.doc_id] for row in redacted if row.text != "[SECRET]"
    )
    for (_, length), count in false_negatives.items():
        assert count / keys_per_case < (0.05 if length == 20 else 0.015)


@pytest.mark.parametrize("characters", CLASSES, ids=lambda characters: characters.kind)
def test_sliding_window_entropy_matches_brute_force(spark, characters):
    rng, width = random.Random(1), characters.window
    alphabets = [characters.alphabet[: rng.randint(1, 66)] for _ in range(60)]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(width - 3, 90)))
        for alphabet in alphabets
    ]

    def entropy(window: str) -> float:
        return -sum(n / width * math.log2(n / width) for n in Counter(window).values())

    docs_df = documents(spark, enumerate(texts))
    for text, actual in docs_df.select(
        "text", max_window_entropy(F.col("text"), characters)
    ).collect():
        windows = [text[i : i + width] for i in range(len(text) - width + 1)]
        assert actual == pytest.approx(
            max(map(entropy, windows), default=None), abs=1e-7
        )


def test_redaction_plan_has_no_python_udf_or_shuffle(spark, odd_corpus, capsys):
    redact_secrets(spark.read.parquet(f"{odd_corpus}/documents.parquet")).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
