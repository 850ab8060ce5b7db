"""Strict JSON parsing.

Spark's JSON functions ignore trailing content and reformat numbers and nested values. Validation
must reject trailing content, and raw tables must preserve literals such as ``12.50`` verbatim.

The outline parser (``json_outline``) defines the results of these functions. Spark's parser and a
regex are tried first purely as fast paths, and give the same results on any input they can parse.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonekit.functions import json_outline
from zonekit.functions.columns import let
from zonekit.functions.json_outline import WHITESPACE, STRING

_FAST_PATH_DEPTH = 8
# Spark's parser rejects deeply nested values. No lookup path comes close to this depth.
_LOOKUP_DEPTH = 100


def _nested_pattern(depth: int) -> str:
    inner_pattern = f"|{_nested_pattern(depth - 1)}" if depth > 1 else ""
    return rf"""[\[{{](?:[^"'\[\]{{}}]++|{STRING}{inner_pattern})*+[\]}}]"""


_MEMBER = (
    rf"\G{WHITESPACE}[{{,]{WHITESPACE}{STRING}{WHITESPACE}:{WHITESPACE}"
    rf"({STRING}|[-+.\w]++|{_nested_pattern(_FAST_PATH_DEPTH)})"
    rf"(?={WHITESPACE}(?:,|\}}{WHITESPACE}\z))"
)

_ARRAY = rf"(?=\[){_nested_pattern(_FAST_PATH_DEPTH)}"
# Captures a value's prefix, then the value. Outer brackets of a too-deep array go in the prefix.
_NEXT_VALUE = (
    rf"\G((?:[\]{{}}, \t\r\n]++|{STRING}{WHITESPACE}:|null|(?!{_ARRAY})\[)*+)"
    rf"({STRING}|[-+.\w]++|{_ARRAY})"
)
# JSON strings can't contain an unescaped tab, so this never collides with part of a member name.
_PLACEHOLDER = "\t0"


def parse_for_lookup(text: Column) -> Column:
    """Parse a JSON object into a variant for path lookups. Duplicate keys keep their last value.

    Returns null for invalid JSON, and may return null for valid JSON that isn't an object.
    """

    def normalize_json(outline: Column) -> Column:
        def get_fields_to_drop(fields: Column) -> Column:
            reversed_keys = F.reverse(F.arrays_zip(fields["parent"], fields["path"]))

            def should_drop(keys: Column, field: Column, index: Column) -> Column:
                reverse_pos = F.size(fields) - index
                is_last = (
                    F.array_position(keys, F.get(keys, reverse_pos - 1)) == reverse_pos
                )
                entry = F.get(outline, field["at"])
                return (entry["depth"] == _LOOKUP_DEPTH) | (
                    (entry["name"] != "") & ~is_last
                )

            return let(
                reversed_keys,
                lambda keys: F.filter(fields, lambda x, i: should_drop(keys, x, i)),
            )

        to_drop = let(json_outline.fields(outline), get_fields_to_drop)
        return F.when(
            outline.isNotNull(),
            let(to_drop, lambda x: json_outline.drop_fields(outline, x)),
        )

    # The parser stops after the first value, so append a sentinel to detect trailing content.
    sentinel = F.xxhash64(text)
    fast_path = let(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))),
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == sentinel,
            variant_at(pair, "$[0]"),
        ),
    )
    return F.coalesce(
        fast_path,
        F.try_parse_json(let(json_outline.parse_object_outline(text), normalize_json)),
    )


def variant_at(variant: Column, path: str) -> Column:
    return F.try_variant_get(variant, path, "variant")


def typed_at(variant: Column, path: str, data_type: str) -> Column:
    """Return the string or boolean at ``path``, or null if its type isn't ``data_type``."""
    value = variant_at(variant, path)
    return F.when(
        F.schema_of_variant(value) == data_type.upper(), value.try_cast(data_type)
    )


def is_object(text: Column) -> Column:
    """Check whether ``text`` is a JSON object. Assumes it is valid JSON."""
    return text.rlike(rf"\A{WHITESPACE}\{{")


def members(text: Column) -> Column:
    """Parse a JSON object into its member ``names`` and ``tokens`` (the raw JSON of each value).

    Returns null unless the text is a single JSON object with no duplicate member names.
    """

    def null_if_incomplete(parsed: Column) -> Column:
        count = F.array_size(parsed["names"])
        return F.when((count > 0) & (F.array_size(parsed["tokens"]) == count), parsed)

    def null_if_duplicate_names(parsed: Column) -> Column:
        names = parsed["names"]
        return F.when(
            F.array_size(F.array_distinct(names)) == F.array_size(names), parsed
        )

    tokens = F.regexp_extract_all(text, F.lit(_MEMBER), 1)
    fast_path = let(record(F.json_object_keys(text), tokens), null_if_incomplete)
    return let(F.coalesce(fast_path, counted_members(text)), null_if_duplicate_names)


def counted_members(text: Column) -> Column:
    """Extract an object's members using only the outline parser, keeping duplicate names."""
    outline = json_outline.parse_object_outline(text)
    return let(
        outline, lambda x: F.when(x.isNotNull(), json_outline.top_level_members(x))
    )


def record(names: Column, tokens: Column) -> Column:
    """Build the record struct shared by JSON and delimited formats."""
    return F.struct(names.alias("names"), tokens.alias("tokens"))


def shape(text: Column) -> Column:
    """Replace every value in valid JSON, except nulls and objects, with a fixed placeholder."""
    return F.regexp_replace(text, _NEXT_VALUE, f"$1{_PLACEHOLDER}")


def split_on_placeholders(json_shape: Column) -> Column:
    """Split the result of :func:`shape` into the segments around its placeholders."""
    return F.split(json_shape, _PLACEHOLDER)


def fill_placeholders(segments: Column, text: Column) -> Column:
    """Interleave a shape's segments with the values from ``text``, copied verbatim."""
    values = F.regexp_extract_all(text, F.lit(_NEXT_VALUE), 2)
    filled = F.zip_with(
        segments, values, lambda segment, value: F.concat_ws("", segment, value)
    )
    return F.array_join(filled, "")
