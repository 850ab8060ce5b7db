"""Synthetic text and DataFrames for testing the corpus operators."""

import random
import re
from collections.abc import Iterable

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key document size kept group text_hash _salt start mixed a.b".split()
)

_SYLLABLES = "an ble ch ed en er ing ly nd on or ou re st th ti un ver wh zu".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate synthetic sentences, deterministic for a given seed."""
    rng = random.Random(seed)
    parts = []
    is_sentence_start = True
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0]
        parts.append((word.title() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  padded \r\n lines \r\n lines \r\n\n\n",
    "ÀÉ İstanbul ΟΔΟΣ straße e\u0301 \u0301x 日本語 😀🏽 it's we'LL 12345",
    "no\u00a0break\u2003space\x1c\x85here\ufeff \x00 nul",
    "a a a a a a a a",
    "x" * 30_000,
    generate_text(7, 30_000),
]


def documents(spark, rows: Iterable[tuple]):
    """Create a DataFrame from (doc_id, text) rows, optionally followed by lang and source."""
    rows_with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in rows_with_defaults
    ]
    return spark.createDataFrame(rows_with_length, DOCUMENT_SCHEMA).coalesce(2)


def edge_case_rows() -> list[tuple]:
    """Return rows with edge-case text, nulls in each column, a duplicate row and a duplicate ID."""
    rows = [(900 + i, text, "en", "web") for i, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = (950, generate_text(950), "en", "web")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (950, generate_text(951), "en", "web"),
        (None, generate_text(952), "en", "web"),
        (-5, generate_text(953), None, None),
    ]


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def sorted_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
