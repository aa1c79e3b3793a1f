"""Extract the relevant fields of a message body as tagged values (see ``tagged_json``).

Nearly every body is a flat object of plain strings and numbers with one nested sample list. These
take a fast path: a single regex captures the fields, and counting the list's items validates their
syntax. This costs half as much as general JSON parsing. All other bodies fall back to the full
parser, which gives the same result.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    json_array_length,
    nullif,
    regexp_replace,
    split,
    when,
)

from pulseloom.functions import tagged_json as tagged
from pulseloom.functions.numbers import number_list_length

# JSON keys of a message body.
BED_KEY = "mappedLocationString"
TIME_KEY = "observationTime"
SOURCE_KEY = "sourceSystem"
UNIT_KEY = "unit"
RATE_KEY = "samplingRate"
WRAPPER_KEY = "numericValues"
SAMPLES_KEY = "value"

SCALAR_COLUMNS = {
    BED_KEY: "_bed",
    TIME_KEY: "_time",
    SOURCE_KEY: "_source",
    UNIT_KEY: "_unit",
    RATE_KEY: "_rate",
}
VALUE_COLUMNS = (
    *SCALAR_COLUMNS.values(),
    "_wrapper",
    "_samples",
    "_list",
    "_length",
    "_is_object",
)

_TEXT = r'[^"\\\x00-\x1f]+'
_NUMBER = f"(?>{tagged.JSON_NUMBER})"
_KEYS = "|".join([*SCALAR_COLUMNS, WRAPPER_KEY, SAMPLES_KEY])
_IGNORED_MEMBER = f'"(?!(?:{_KEYS})"){_TEXT}": ?(?:"{_TEXT}"|{_NUMBER}|true|false|null)'
_SAMPLES = rf'"{SAMPLES_KEY}": ?(\[[-+.,0123456789eE ]*\])'
_WRAPPER = rf"\{{(?:{_IGNORED_MEMBER}, ?)*+{_SAMPLES}(?:, ?{_IGNORED_MEMBER})*+\}}"
_MEMBER = "|".join(
    [
        f'"{BED_KEY}": ?"({_TEXT})"',
        f'"{TIME_KEY}": ?({_NUMBER})',
        f'"{SOURCE_KEY}": ?"({_TEXT})"',
        f'"{UNIT_KEY}": ?"({_TEXT})"',
        f'"{RATE_KEY}": ?({_NUMBER})',
        # Only one list is validated, so a body with a second wrapper cannot take the fast path.
        rf'"{WRAPPER_KEY}": ?{_WRAPPER}(?!(?s:.*?)"{WRAPPER_KEY}")',
        _IGNORED_MEMBER,
    ]
)
# Members may appear in any order, and some may be missing.
FAST_PATH_BODY_PATTERN = rf'\A\{{(?:(?:{_MEMBER})(?:, ?(?=")|(?=\}})))++\}}\z'
# Replacement templates for the fast path: five tagged scalars and the sample list, one per line.
_SCALAR_CAPTURES = "\n".join(["|$1", "$2|", "|$3", "|$4", "$5|"])
_CAPTURES = f"{_SCALAR_CAPTURES}\n$6"
_NOT_CAPTURED = "|"


def with_body_values(messages: DataFrame) -> DataFrame:
    """Parse each message body and add the :data:`VALUE_COLUMNS`.

    * The :data:`SCALAR_COLUMNS` are tagged values, null where the key is missing.
    * ``_wrapper`` and ``_samples`` are also tagged values, but may be null when they are valid.
    * ``_list`` is the raw text of the sample list, and ``_length`` is its item count.
    * ``_is_object`` indicates whether the body is exactly one JSON object.
    """
    for step in _body_parsing_steps():
        messages = messages.withColumns(step)
    return messages.drop("_captures", "_counted", "_members")


def with_scalar_values(messages: DataFrame) -> DataFrame:
    """Add only the :data:`SCALAR_COLUMNS`. The fast path neither copies nor validates the list."""
    for step in _scalar_parsing_steps():
        messages = messages.withColumns(step)
    return messages.drop("_captures", "_members")


def _captures(template: str) -> Column:
    body = col("body")
    return split(
        nullif(regexp_replace(body, FAST_PATH_BODY_PATTERN, template), body), "\n"
    )


def _scalar_columns() -> dict[str, Column]:
    captures = col("_captures")
    members = col("_members")

    def extract_scalar(index: int, key: str) -> Column:
        captured = when(captures[index] != _NOT_CAPTURED, captures[index])
        return captured.otherwise(tagged.get_member(members, key))

    return {
        name: extract_scalar(index, key)
        for index, (key, name) in enumerate(SCALAR_COLUMNS.items())
    }


@cache
def _scalar_parsing_steps() -> tuple[dict[str, Column], ...]:
    fallback_body = when(col("_captures").isNull(), col("body"))
    return (
        {"_captures": _captures(_SCALAR_CAPTURES)},
        {
            "_members": tagged.parse_object(
                fallback_body, [*SCALAR_COLUMNS, WRAPPER_KEY]
            )
        },
        _scalar_columns(),
    )


@cache
def _body_parsing_steps() -> tuple[dict[str, Column], ...]:
    # Cached per process because building these expressions takes thousands of JVM calls.
    body, captures, item_count, members = map(
        col, ("body", "_captures", "_counted", "_members")
    )
    last_capture = element_at(captures, -1)
    captured_list = when(last_capture != "", last_capture)
    keys = [*SCALAR_COLUMNS, WRAPPER_KEY]
    # A list that json_array_length rejects may just exceed its limits, so use the full parser.
    is_fast_path = item_count.isNotNull() | last_capture.eqNullSafe("")
    parse_steps = (
        {"_captures": _captures(_CAPTURES)},
        {"_counted": json_array_length(captured_list)},
        {"_members": tagged.parse_object(when(~is_fast_path, body), keys)},
    )

    wrapper = tagged.get_member(members, WRAPPER_KEY)
    samples = tagged.get_nested_member(wrapper, SAMPLES_KEY)
    value_columns = {
        **_scalar_columns(),
        "_wrapper": wrapper,
        "_samples": samples,
        "_list": coalesce(captured_list, tagged.as_number_list_text(samples)),
        "_is_object": is_fast_path | members.isNotNull(),
    }
    length = coalesce(item_count, number_list_length(col("_list")))
    return *parse_steps, value_columns, {"_length": length}
