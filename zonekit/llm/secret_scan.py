"""Detect and redact credentials by regex and entropy, using only native Spark expressions.

Each text is scanned in full within its row, so no shuffle is needed. Offsets are zero-based code
point positions, and end offsets are exclusive.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.functions.columns import let, prefix_scan
from zonekit.llm.documents import text_or_empty, replace_texts


class Pattern(NamedTuple):
    """A regex detection rule.

    The secret is capture group ``group``, which must end the match and contain at least
    ``least_length`` characters.
    """

    kind: str
    expression: str
    group: int = 0
    least_length: int = 1


class CharacterClass(NamedTuple):
    """An entropy detection rule for runs of characters from ``alphabet``.

    A run is a secret if any substring of length ``window`` has an entropy of at least
    ``least_bits`` per character. ``allow_list`` extends the global allow list for this class only.
    """

    kind: str
    alphabet: str
    window: int
    least_bits: float
    ignores_case: bool = False
    allow_list: Sequence[str] = ()


def entropy_threshold(
    alphabet_size: int, window: int, miss_rate: float = 0.01
) -> float:
    """Return the highest threshold that misses at most ``miss_rate`` of uniformly random windows.

    The result is in bits per character. Entropy depends only on character counts, so this
    enumerates the integer partitions of the window size.
    """

    def integer_partitions(total: int, max_part: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
        for first in range(1, min(total, max_part) + 1):
            yield from (
                (first, *rest) for rest in integer_partitions(total - first, first)
            )

    def entropy(counts: tuple[int, ...]) -> float:
        return math.log2(window) - sum(n * math.log2(n) for n in counts) / window

    cumulative_count = 0
    for counts in sorted(integer_partitions(window, window), key=entropy):
        symmetries = math.prod(
            map(math.factorial, [*counts, *Counter(counts).values()])
        )
        cumulative_count += (
            math.perm(alphabet_size, len(counts)) * math.factorial(window) // symmetries
        )
        if cumulative_count > miss_rate * alphabet_size**window:
            break
    # Allow for rounding error so that a window exactly at the threshold is still detected.
    return entropy(counts) - 1e-6


def _make_single_case_class(
    kind: str, alphabet: str, window: int = 20
) -> CharacterClass:
    """Build a character class with a threshold calibrated to its alphabet.

    The threshold is low enough to flag words with a numeric prefix or suffix, so those are
    allow-listed.
    """
    min_entropy = entropy_threshold(len(alphabet), window)
    numbered_word_patterns = ("[A-Za-z]++[0-9]++", "[0-9]++[A-Za-z]++")
    return CharacterClass(
        kind, alphabet, window, min_entropy, allow_list=numbered_word_patterns
    )


# Values assigned to credential-like names, cloud access key IDs, and long lowercase hex strings.
PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        least_length=8,
    ),
    Pattern("access", "AKIA[A-Z0-9]{12,}"),
    Pattern("hex", "[0-9a-f]{32,}"),
)
# Random hex and base64 windows have about 3.6 and 4.0 bits of entropy per character, respectively.
CLASSES = (
    CharacterClass("entropy_hex", "0123456789abcdef", 32, 3.0, ignores_case=True),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.8
    ),
    _make_single_case_class("entropy_base32", string.ascii_uppercase + "234567"),
    _make_single_case_class("entropy_base32_lower", string.ascii_lowercase + "234567"),
    _make_single_case_class("entropy_base36", string.ascii_uppercase + string.digits),
    _make_single_case_class(
        "entropy_base36_lower", string.ascii_lowercase + string.digits
    ),
)
# High-entropy false positives: delimited words and numbers (such as paths), camel-case
# identifiers, UUIDs, and placeholders or alphabet sequences.
ALLOW_LIST = (
    r"(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?![A-Za-z0-9])|[+/_-])++",
    r"[a-z]*+(?:[A-Z][a-z]{2,}+)++[0-9]*+",
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    r"(?i:.*(?:example|placeholder|abcdefgh|0123456789).*)",
)

# Fixed-point scale for entropy sums, so sliding the window accumulates no rounding error.
_UNITS_PER_BIT = 1 << 30
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


@dataclass(frozen=True)
class ScanRules:
    """Secret detection rules. The allow list applies only to entropy-based matches.

    With ``whole_matches``, a pattern's span covers the full match, including any prefix such as
    the variable name.
    """

    patterns: Sequence[Pattern] = PATTERNS
    classes: Sequence[CharacterClass] = CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False


def find_secrets(documents: DataFrame, rules: ScanRules = ScanRules()) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` per row, keeping duplicates. Null text has no secrets."""
    secrets = F.explode(F.array(find_secret_spans(text_or_empty(), rules))).alias(
        "secrets"
    )
    return documents.select(F.col("doc_id").cast("long"), secrets)


def redact_secrets(
    documents: DataFrame, rules: ScanRules = ScanRules(), mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each run of overlapping secrets with one ``mask``, keeping all rows and columns.

    Rows without secrets, including those with null text, are unchanged.
    """
    text = text_or_empty("document.text")
    redacted = let(
        find_secret_spans(text, rules), lambda spans: _mask_spans(text, spans, mask)
    )
    return replace_texts(documents.select(F.struct("*").alias("document")), redacted)


def find_secret_spans(text: Column, rules: ScanRules = ScanRules()) -> Column:
    """Return each secret's ``kind``, ``start`` and ``end``, sorted by start, then rule order.

    Matches of one pattern are leftmost and non-overlapping, but different kinds may overlap. A
    high-entropy string is reported in full, unless an earlier rule matched exactly the same span.
    """
    spans_by_rule = [
        _detect_by_pattern(text, pattern, rules.whole_matches)
        for pattern in rules.patterns
    ]
    spans_by_rule += [
        _detect_by_entropy(text, char_class, rules.allow_list)
        for char_class in rules.classes
    ]
    kinds = F.lit([rule.kind for rule in (*rules.patterns, *rules.classes)])

    def sort_spans(spans: Column, *fields: str) -> Column:
        keyed = F.transform(
            spans, lambda span: F.struct(*(span[name].alias(name) for name in fields))
        )
        return F.sort_array(keyed)

    def with_rule_index(spans: Column, index: int) -> Column:
        return F.transform(spans, lambda span: span.withField("rule", F.lit(index)))

    def deduplicate_spans(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            previous = F.get(spans, index - 1).dropFields("rule")
            is_pattern_match = span["rule"] < len(rules.patterns)
            return is_pattern_match | ~span.dropFields("rule").eqNullSafe(previous)

        return F.filter(spans, should_keep)

    def label_span(span: Column) -> Column:
        kind = F.get(kinds, span["rule"]).alias("kind")
        return F.struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    spans = F.concat(
        *(with_rule_index(spans, index) for index, spans in enumerate(spans_by_rule))
    )
    spans = let(sort_spans(spans, "start", "end", "rule"), deduplicate_spans)
    return F.transform(sort_spans(spans, "start", "rule", "end"), label_span)


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy over a string's sliding windows, in bits per character.

    For counts c in a window of w characters, the entropy is log2(w) - sum(c log2 c) / w. Each step
    changes at most two counts, so the sum is updated incrementally. Returns null if the string is
    shorter than the window.
    """
    width = char_class.window
    terms = [round(n * math.log2(max(n, 1)) * _UNITS_PER_BIT) for n in range(width + 2)]
    deltas = F.lit([float(high - low) for low, high in zip(terms, terms[1:])])
    chars = F.split(F.lower(candidate) if char_class.ignores_case else candidate, "")

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def scan_windows(codes: Column) -> Column:
        def slide_window(acc: Column, index: Column) -> Column:
            incoming = F.get(codes, index)
            outgoing = F.ifnull(F.get(codes, index - width), F.lit(-1))
            increment = F.get(deltas, F.get(acc["counts"], incoming))
            decrement = F.zeroifnull(F.get(deltas, F.get(acc["counts"], outgoing) - 1))
            total = acc["total"] + F.when(
                incoming != outgoing, increment - decrement
            ).otherwise(0.0)
            counts = F.transform(
                acc["counts"],
                lambda n, code: n
                + (code == incoming).cast("int")
                - (code == outgoing).cast("int"),
            )
            return make_state(
                counts, total, F.when(index >= width - 1, F.least(acc["least"], total))
            )

        zero_counts = F.array_repeat(F.lit(0), len(char_class.alphabet))
        initial_state = make_state(zero_counts, F.lit(0.0), F.lit(None).cast("double"))
        return F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1), initial_state, slide_window
        )["least"]

    codes = F.transform(
        chars, lambda char: F.position(char, F.lit(char_class.alphabet)) - 1
    )
    return math.log2(width) - let(codes, scan_windows) / (width * _UNITS_PER_BIT)


def _detect_by_pattern(text: Column, pattern: Pattern, whole_matches: bool) -> Column:
    matches = _extract_matches(text, pattern.expression, pattern.group, whole_matches)
    return F.filter(
        matches, lambda match: F.length(match["value"]) >= pattern.least_length
    )


def _detect_by_entropy(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    alphabet = (
        char_class.alphabet + char_class.alphabet.upper() * char_class.ignores_case
    )
    char_regex = "[" + "".join(rf"\x{{{ord(char):x}}}" for char in alphabet) + "]"
    candidates = _extract_matches(
        text, f"(?<!{char_regex}){char_regex}{{{char_class.window},}}+", 0
    )
    allow_regex = rf"\A(?:{'|'.join([*allow_list, *char_class.allow_list])})\z"

    def is_secret(match: Column) -> Column:
        is_high_entropy = (
            max_window_entropy(match["value"], char_class) >= char_class.least_bits
        )
        return F.when(match["value"].rlike(allow_regex), False).otherwise(
            is_high_entropy
        )

    return F.filter(candidates, is_secret)


def _extract_matches(
    text: Column, regex: str, group: int, whole_matches: bool = False
) -> Column:
    """Extract the ``value``, ``start`` and ``end`` of the capture group that ends each match.

    With ``whole_matches``, the offsets cover the full match. Spark doesn't expose the offsets of
    all matches, so they are computed as a cumulative sum of match and gap lengths.
    """

    def make_span(match: Column, end: Column) -> Column:
        start = end - F.length(match["whole" if whole_matches else "value"])
        return F.struct(
            match["value"].alias("value"), start.alias("start"), end.alias("end")
        )

    def make_match(full_match: Column, value: Column) -> Column:
        return F.struct(full_match.alias("whole"), value.alias("value"))

    def locate_matches(matched_texts: Column) -> Column:
        gaps = F.slice(F.split(text, regex), 1, F.size(matched_texts))
        strides = F.zip_with(
            gaps, matched_texts, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = prefix_scan(strides, operator.add)
        values = (
            F.regexp_extract_all(text, F.lit(regex), group) if group else matched_texts
        )
        matches = F.zip_with(matched_texts, values, make_match)
        return F.when(
            F.size(matched_texts) > 0, F.zip_with(matches, ends, make_span)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(regex), 0), locate_matches)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Return the text with the spans masked, or null if there are no spans.

    The text is sliced as UTF-32, whose fixed width allows constant-time access by offset.
    """
    prefix = F.lit((_BYTE_ORDER_MARK + mask).encode("utf-32-be"))

    def build_masked_text(encoded: Column) -> Column:
        def build_piece(end: Column, index: Column) -> Column:
            next_start = F.get(spans, index + 1)["start"]
            gap_size = F.ifnull(4 * next_start, F.octet_length(encoded)) - 4 * end
            piece = F.decode(
                F.concat(prefix, F.substring(encoded, 4 * end + 1, gap_size)), "UTF-32"
            )
            return F.when(next_start.isNull() | (next_start > end), piece)

        pieces = F.transform(prefix_scan(spans["end"], F.greatest), build_piece)
        return F.concat(
            F.left(text, F.get(spans, 0)["start"]), F.array_join(pieces, "")
        )

    encoded = F.encode(F.concat(F.lit(" "), text), "UTF-32")
    text_bytes = F.substring(encoded, -4 * F.length(text), 4 * F.length(text))
    return F.when(F.size(spans) > 0, let(text_bytes, build_masked_text))
