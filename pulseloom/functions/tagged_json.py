"""Strict JSON parsing that preserves each value's original type and representation.

``from_json`` alone cannot distinguish a missing key from a null, ``"300"`` from ``300``, or ``300``
from ``300.0``, and it ignores trailing text after the object. The export depends on all of these.
A single ``regexp_replace`` therefore first converts every scalar to a string tagged with a pipe
(leading for strings, trailing otherwise), and ``from_json`` then parses plain strings:

    "mV"  ->  |mV          300  ->  300|          null  ->  null|          [1, 2.5]  ->  [1, 2.5]|

A number array is kept as a single string, so jobs that do not read the samples avoid the cost of
converting them. Objects and other arrays are returned as JSON text with tagged members.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring_index,
    when,
)

from pulseloom.functions.evaluation import let

JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"

_STRING = r'"((?:[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+)"'
_WHITESPACE = r"[ \t\n\r]*+"
_ITEM = rf"{_WHITESPACE}(?>{JSON_NUMBER}|null|NaN|-?Infinity){_WHITESPACE}"
_NUMBER_LIST = rf"\[(?:{_ITEM}(?:,{_ITEM})*+|{_WHITESPACE})\]"
_BARE_VALUE = rf"((?>{_NUMBER_LIST}|{JSON_NUMBER}|null|true|false|NaN|-?Infinity))"
# A quote that starts an invalid string consumes the remaining input, so the document is truncated
# and fails to parse.
_TOKEN = rf'(?s){_STRING}|{_BARE_VALUE}|".*'

_UNLIMITED = str(2**31 - 1)
READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowUnquotedControlChars": "true",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}
# The parser's key length limit is not configurable. Input that exceeds it is parsed again with
# its long keys truncated.
_MAX_KEY_BYTES = 50_000
_CHARACTER = r'(?>[^"\\]|\\u.{4}|\\.)'
_LONG_KEY = rf'(?<!\\)("\|{_CHARACTER}{{8000}}+){_CHARACTER}*+(?="{_WHITESPACE}:)'

NULL = "null|"
EMPTY_STRING = "|"


def _build_struct_ddl(keys: Sequence[str], *extra_fields: str) -> str:
    fields = [*(f"|{key}" for key in keys), *extra_fields]
    return "struct<{}>".format(", ".join(f"`{field}`: string" for field in fields))


def _parse_tagged_json(text: Column, object_type: str) -> Column:
    # Parse [<tagged text>, {"text": <tagged text>, "end": ""}]. The parser tolerates some syntax
    # errors in the members it converts, but none in the copy it skips. No tagged key can equal
    # "end", so finding that sentinel in the second element proves the input was exactly one object.
    def parse(tagged: Column) -> Column:
        document = concat(
            lit("["), tagged, lit(',{"text":'), tagged, lit(',"end":""}]')
        )
        parsed = from_json(document, f"array<{object_type}>", READ_OPTIONS)
        return let(
            parsed, lambda arr: when(get(arr, 1)["end"].isNotNull(), get(arr, 0))
        )

    def parse_with_long_key_fallback(tagged: Column) -> Column:
        oversized_text = when(octet_length(tagged) > _MAX_KEY_BYTES, tagged)
        return coalesce(
            parse(tagged), parse(regexp_replace(oversized_text, _LONG_KEY, "$1"))
        )

    return let(regexp_replace(text, _TOKEN, '"$2|$1"'), parse_with_long_key_fallback)


def parse_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse the given keys of ``text`` into a struct for use with :func:`get_member`.

    Returns null unless ``text`` is a single JSON object.
    """
    return _parse_tagged_json(text, _build_struct_ddl(keys, "end"))


def parse_entries(text: Column) -> Column:
    """Parse all members of ``text`` into tagged key-value pairs, preserving their order.

    Returns null unless ``text`` is a single JSON object.
    """
    return map_entries(_parse_tagged_json(text, "map<string, string>"))


def get_member(members: Column, key: str) -> Column:
    """Return the tagged value of the last occurrence of ``key``, or null if the key is missing."""
    return members[f"|{key}"]


def get_nested_member(value: Column, key: str) -> Column:
    """Return the tagged value for ``key`` in a tagged object, or null for other types."""
    object_json = when(value.startswith("{"), value)
    return get_member(
        from_json(object_json, _build_struct_ddl([key]), READ_OPTIONS), key
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a tagged value, or null if the value is missing.

    The type is one of ``string``, ``object``, ``array``, ``null``, ``boolean`` or ``number``.
    """
    return (
        when(value.startswith("|"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value == NULL, "null")
        .when(value.isin("true|", "false|"), "boolean")
        .when(value.isNotNull(), "number")
    )


def as_string(value: Column) -> Column:
    """Return the untagged text of a string value, or null for other types."""
    return when(value.startswith("|"), substr(value, lit(2)))


def as_number_text(value: Column) -> Column:
    """Return the original text of a number, or null for other types."""
    return when(value.rlike("^[-0-9NI]"), substring_index(value, "|", 1))


def is_number_list(value: Column) -> Column:
    """Check whether a value is an array containing only numbers and nulls."""
    return value.startswith("[") & value.endswith("|")


def as_number_list_text(value: Column) -> Column:
    """Return the original text of an array of numbers and nulls, or null for other values."""
    return when(is_number_list(value), substring_index(value, "|", 1))


def tokenize_value(value: Column) -> Column:
    """Split a non-string value into untagged JSON tokens: strings, numbers or single characters."""
    string_tail_pattern = r'(?:[^"\\]+|\\.)*+"'
    untagged_nested = regexp_replace(
        value, rf'(")\|({string_tail_pattern})|"([^"|]*)\|"', "$1$2$3"
    )
    untagged = when(value.endswith("|"), substring_index(value, "|", 1)).otherwise(
        untagged_nested
    )
    # Nested number arrays were parsed as strings, so their whitespace comes back escaped.
    tokens = regexp_extract_all(
        untagged, lit(rf'\\[nrt]|("{string_tail_pattern}|{JSON_NUMBER}|\S)'), 1
    )
    return array_remove(tokens, "")
