"""Value extraction and type inference for raw records.

A record is a struct of ``names`` and ``tokens``. A token is an unquoted delimited field or a raw
JSON value. There is no type coercion: ``007`` and ``"5"`` are strings.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonekit.functions.columns import first_match
from zonekit.functions.json_outline import decode_json_string

TYPES = ("array", "bigint", "boolean", "double", "string", "struct")
NUMBER_TYPES = ("bigint", "double")

_TYPE_BITS = {name: 1 << position for position, name in enumerate(TYPES)}
_JSON_TYPE_BY_START = {
    '"': "string",
    "{": "struct",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}
_INTEGER = r"\A-?(?:0|[1-9][0-9]{0,18})\z"
_NUMBER = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?\z"


class TypedValue(NamedTuple):
    """A value's inferred type name and text. Both are null for a null or missing value."""

    type: Column
    text: Column

    @classmethod
    def of_json(cls, token: Column) -> TypedValue:
        """Parse a valid JSON token."""
        cases = [
            (token.startswith(prefix), name)
            for prefix, name in _JSON_TYPE_BY_START.items()
        ]
        is_not_null = token != "null"
        return cls(
            first_match(
                [*cases, (_is_bigint(token), "bigint"), (is_not_null, "double")]
            ),
            F.when(token.startswith('"'), decode_json_string(token)).when(
                is_not_null, token
            ),
        )

    @classmethod
    def of_field(cls, token: Column) -> TypedValue:
        """Parse a delimited field, treating an empty field as null."""
        # First-character and length checks rule out most strings without running a regex.
        may_be_number = (token >= "-") & (token < ":")
        cases = [
            (may_be_number & _is_bigint(token), "bigint"),
            (may_be_number & token.rlike(_NUMBER), "double"),
            (
                (F.octet_length(token) <= 5) & F.lower(token).isin("true", "false"),
                "boolean",
            ),
            (token != "", "string"),
        ]
        return cls(first_match(cases), F.when(token != "", token))

    @classmethod
    def of(cls, token: Column, is_json: Column) -> TypedValue:
        pairs = zip(cls.of_json(token), cls.of_field(token))
        return cls(
            *(F.when(is_json, member).otherwise(field) for member, field in pairs)
        )

    def only(self, data_type: str) -> Column:
        """Return the value if it has exactly this type, else null. Nested values stay JSON text."""
        return F.when(self.type == data_type, self.text).cast(storage_type(data_type))

    def number(self) -> Column:
        """Return the value as a double if it is numeric, else null."""
        return F.when(self.type.isin(*NUMBER_TYPES), self.text).cast("double")

    def fitting(self, column_type: str) -> Column:
        """Cast the value for a ``column_type`` column, or return null if it is incompatible."""
        if column_type == "string":
            return self.text
        return self.number() if column_type == "double" else self.only(column_type)

    def misfits(self, column_type: Column) -> Column:
        """Check whether the value is incompatible with ``column_type``."""
        integer_type = F.when(column_type == "double", "double").otherwise("bigint")
        is_mismatch = F.replace(self.type, F.lit("bigint"), integer_type) != column_type
        return (column_type != "string") & is_mismatch.eqNullSafe(True)


def _is_bigint(token: Column) -> Column:
    in_range = (F.octet_length(token) < 19) | token.try_cast("bigint").isNotNull()
    return token.rlike(_INTEGER) & in_range


def get_column_token(record: Column, name: Column | str) -> Column:
    """Return the token for a column, or null if the record has no such column."""
    return F.get(
        record["tokens"], (F.array_position(record["names"], name) - 1).cast("int")
    )


def storage_type(data_type: str) -> str:
    """Return the Spark type used to store values of ``data_type``."""
    return data_type if data_type in (*NUMBER_TYPES, "boolean") else "string"


def type_bit(data_type: Column) -> Column:
    """Map a type to a bit flag, so ``bit_or`` can aggregate types into a fixed-width bitmask."""
    return first_match(
        ((data_type == name, bit) for name, bit in _TYPE_BITS.items()), 0
    )


def type_names(bitmask: Column) -> Column:
    """Decode a bitmask into a sorted array of type names."""
    names = [
        F.when(bitmask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return F.array_compact(F.array(*names))


def widest_type(types: Column) -> Column:
    """Return the narrowest common column type for an array of distinct types."""
    all_numeric = F.sort_array(types) == F.lit(list(NUMBER_TYPES))
    return first_match(
        [(F.size(types) == 1, types[0]), (all_numeric, "double")], "string"
    )
