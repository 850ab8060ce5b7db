"""Parse the structure of arbitrarily nested JSON by tracking brackets outside strings.

An *outline* is an array of segments (``pieces``), made by splitting the text before each bracket
and comma. Each segment starts with that delimiter (``mark``), followed by an optional member name
and an optional scalar value. Segments hold the raw text, with no normalization or decoding.
"""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonekit.functions.columns import first_match, let, prefix_scan

WHITESPACE = r"[ \t\r\n]*+"
STRING = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u\p{XDigit}{4})[^"\\\x00-\x1f]*+)*+"'

_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+"
_SCALAR = rf"{STRING}|{_NUMBER}|true|false|null"
_MEMBER_KEY = rf"{STRING}{WHITESPACE}:{WHITESPACE}"
_SEGMENT = rf"[\[\]{{}},]{WHITESPACE}(?:({STRING}){WHITESPACE}:{WHITESPACE})?+({_SCALAR})?+{WHITESPACE}"
# Approximates the JSON grammar, since a regex can't track which bracket is open.
_RUN = (
    rf"(?:\[{WHITESPACE}(?!])|\{{{WHITESPACE}{_MEMBER_KEY})*+"
    rf"(?>{_SCALAR}|\[{WHITESPACE}]|\{{{WHITESPACE}}})[\]}} \t\r\n]*+"
)
_LOOSE_JSON = (
    rf"\A{WHITESPACE}(?=[\[{{]){_RUN}(?:,{WHITESPACE}(?:{_MEMBER_KEY})?+{_RUN})*+\z"
)
# Sentinel marking where an object's first member was removed. It can't occur in valid JSON.
_GAP = "\x01"
_FIELDS_SCHEMA = (
    "array<struct<path: string, start: string, parent: int, at: int, end: int>>"
)


def decode_json_string(token: Column) -> Column:
    """Unquote and unescape a JSON string literal."""
    unescaped = F.try_parse_json(token).cast("string")
    unquoted = F.substr(token, F.lit(2), F.length(token) - 2)
    return F.when(token.contains("\\"), unescaped).otherwise(unquoted)


def outline(text: Column) -> Column:
    """Split valid JSON into segments, each with a ``name``, ``value`` and ``depth`` after it."""
    names, values = (
        F.regexp_extract_all(text, F.lit(_SEGMENT), group) for group in (1, 2)
    )

    def get_depth_delta(delimiter: Column) -> Column:
        return first_match(
            [(_is_open_bracket(delimiter), 1), (delimiter == ",", 0)], -1
        )

    def build_segments(texts: Column) -> Column:
        delimiters = F.transform(texts, lambda segment: F.substring(segment, 1, 1))
        depths = prefix_scan(F.transform(delimiters, get_depth_delta), operator.add)
        cols = {
            "text": texts,
            "mark": delimiters,
            "name": names,
            "value": values,
            "depth": depths,
        }
        return F.arrays_zip(*(col.alias(name) for name, col in cols.items()))

    return let(F.regexp_extract_all(text, F.lit(_SEGMENT), 0), build_segments)


def parse_object_outline(text: Column) -> Column:
    """Return the outline of the text, or null if it isn't a single valid JSON object."""

    def update_stack(bracket_stack: Column, segment: Column) -> Column:
        delimiter = segment["mark"]
        stack_top = F.substring(bracket_stack, 1, 1)
        expects_object = (delimiter == "}") | (segment["name"] != "")
        transitions = [
            (_is_open_bracket(delimiter), F.concat(delimiter, bracket_stack)),
            (stack_top != F.when(expects_object, "{").otherwise("["), None),
            (delimiter == ",", bracket_stack),
        ]
        return first_match(transitions, F.substr(bracket_stack, F.lit(2)))

    def validate(pieces: Column) -> Column:
        is_balanced = F.aggregate(pieces, F.lit(""), update_stack) == ""
        return F.when((F.get(pieces, 0)["mark"] == "{") & is_balanced, pieces)

    return F.when(text.rlike(_LOOSE_JSON), let(outline(text), validate))


def top_level_members(pieces: Column) -> Column:
    """Return an object's top-level keys as ``names`` and their raw JSON values as ``tokens``."""

    def get_token(field: Column) -> Column:
        value_segments = F.slice(
            pieces, field["at"] + 2, field["end"] - field["at"] - 1
        )
        raw_json = F.btrim(F.array_join(value_segments["text"], ""), F.lit(" \t\r\n"))
        return F.when(_is_open_bracket(field["start"]), raw_json).otherwise(
            field["start"]
        )

    def to_struct(members: Column) -> Column:
        return F.struct(
            members["path"].alias("names"),
            F.transform(members, get_token).alias("tokens"),
        )

    return let(_child_fields(pieces, _root(pieces)), to_struct)


def fields(pieces: Column, *, enter_arrays: bool = True) -> Column:
    """Return all fields of an object, including nested ones, in breadth-first order.

    ``path`` is the parent's path plus ``.name`` for an object member or ``[]`` for an array
    element. ``start`` is the raw scalar value or the opening bracket. A field spans the segments
    from ``at`` to ``end`` (exclusive), and ``parent`` is its parent's ``at`` index.
    """

    def should_expand(field: Column) -> Column:
        return (
            _is_open_bracket(field["start"]) if enter_arrays else field["start"] == "{"
        )

    def build_state(level: Column, visited: Column) -> Column:
        return F.struct(
            level.cast(_FIELDS_SCHEMA).alias("level"),
            visited.cast(_FIELDS_SCHEMA).alias("found"),
        )

    def descend(acc: Column, _: Column) -> Column:
        parents = F.filter(acc["level"], should_expand)
        children = F.flatten(
            F.transform(parents, lambda parent: _child_fields(pieces, parent))
        )
        return let(
            children, lambda level: build_state(level, F.concat(acc["found"], level))
        )

    levels = F.sequence(F.lit(1), F.array_max(pieces["depth"]))
    return F.aggregate(levels, build_state(F.array(_root(pieces)), F.array()), descend)[
        "found"
    ]


def drop_fields(pieces: Column, fields_to_drop: Column) -> Column:
    """Rebuild the JSON text without the given :func:`fields`, preserving the rest verbatim."""

    def get_drop_indices(skip: int) -> Column:
        def get_field_indices(field: Column) -> Column:
            indices = F.sequence(field["at"], field["end"] - 1)
            return F.slice(indices, 1 + skip, F.size(indices))

        return F.flatten(F.transform(fields_to_drop, get_field_indices))

    def with_index(idx: Column, text: Column) -> Column:
        return F.struct(idx.alias("at"), text.alias("text"))

    def build_placeholder(idx: Column) -> Column:
        delimiter = F.get(pieces, idx)["mark"]
        return with_index(
            idx, F.when(_is_open_bracket(delimiter), F.concat(delimiter, F.lit(_GAP)))
        )

    keep_indices = F.array_except(
        F.sequence(F.lit(0), F.size(pieces) - 1), get_drop_indices(skip=0)
    )
    retained = F.transform(
        keep_indices, lambda idx: with_index(idx, F.get(pieces, idx)["text"])
    )
    placeholders = F.transform(
        F.array_except(fields_to_drop["at"], get_drop_indices(skip=1)),
        build_placeholder,
    )
    json_text = F.array_join(F.sort_array(F.concat(retained, placeholders))["text"], "")
    return F.regexp_replace(json_text, f"{_GAP},?", "")


def _is_open_bracket(token: Column) -> Column:
    return token.isin("{", "[")


def _field_struct(**cols: Column) -> Column:
    return F.struct(*(col.alias(name) for name, col in cols.items()))


def _root(pieces: Column) -> Column:
    null_path = F.lit(None).cast("string")
    root_idx = F.lit(-1)
    return _field_struct(
        path=null_path,
        start=F.lit("{"),
        parent=root_idx,
        at=root_idx,
        end=F.size(pieces),
    )


def _child_fields(pieces: Column, parent: Column) -> Column:
    """Return the direct children of an object or array field."""
    open_idx = parent["at"] + 1
    close_idx = parent["end"] - 1

    def get_start_token(idx: Column) -> Column:
        value = F.get(pieces, idx)["value"]
        return F.when(value != "", value).otherwise(F.get(pieces, idx + 1)["mark"])

    def is_field_start(idx: Column) -> Column:
        segment = F.get(pieces, idx)
        is_separator = (segment["mark"] == ",") & (
            segment["depth"] == F.get(pieces, open_idx)["depth"]
        )
        return F.when(idx == open_idx, ~get_start_token(idx).isin("}", "]")).otherwise(
            is_separator
        )

    def build_fields(start_indices: Column) -> Column:
        def build_field(idx: Column, ordinal: Column) -> Column:
            name = F.get(pieces, idx)["name"]
            parent_path = parent["path"]
            path = F.when(name == "", F.concat(parent_path, F.lit("[]")))
            path = path.otherwise(
                F.concat_ws(".", parent_path, decode_json_string(name))
            )
            end = F.coalesce(F.get(start_indices, ordinal + 1), close_idx)
            return _field_struct(
                path=path,
                start=get_start_token(idx),
                parent=parent["at"],
                at=idx,
                end=end,
            )

        return F.transform(start_indices, build_field)

    return let(
        F.filter(F.sequence(open_idx, close_idx - 1), is_field_start), build_fields
    )
