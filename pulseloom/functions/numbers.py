"""Export number formatting: integers verbatim, other numbers in their shortest round-trip form."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    find_in_set,
    format_string,
    instr,
    isnan,
    left,
    length,
    lit,
    overlay,
    printf,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    substring,
    transform,
    translate,
    when,
)

from pulseloom.functions.evaluation import let

# Numbers that need no reformatting. Up to 15 digits always round-trip through a double.
_CANONICAL_NUMBER_PATTERN = (
    r"(?:-?[1-9]\d{0,6}+|0|-0(?=\.))(?:\.(?!0000)\d{1,8}+(?<!\d0))?"
)

_TRAILING_ZEROS = r"(\.\d+?)0+(?![\deE])"
_NEEDS_ELEMENTWISE_FORMATTING = r"[eENI\t\n\r]|\d{8}"
# Below this magnitude, distinct numbers with six decimal places parse to distinct doubles.
_SIX_DECIMAL_PRECISION_LIMIT = 2.0**33
_EPOCH_MICROSECONDS = r"^[1-7]\d{9}\.\d{1,6}0*$"


def is_finite(value: Column) -> Column:
    """Check whether a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < float("inf")


def _strip_trailing_zeros(text: Column) -> Column:
    return regexp_replace(text, _TRAILING_ZEROS, "$1")


def _format_scientific(value: Column, decimals: Column) -> Column:
    """Format a double in scientific notation (``1.5e+17``) with at most 16 decimal places."""
    # Java rounds large integers twice, so derive their final digits from the exact integer value.
    magnitude, base = F.abs(value), 2**62
    high, low = (
        part.cast("long").cast("decimal(19,0)")
        for part in (magnitude / base, magnitude % base)
    )
    integer_text = (high * base + low).cast("string")
    with_guard_digit = left(concat(integer_text, lit("0")), decimals + 2).cast("long")
    digits = left((with_guard_digit + 5).cast("string"), decimals + 1)
    sign = when(value < 0, "-").otherwise("")
    mantissa = overlay(digits, lit("."), 2, 0)
    exact_text = format_string("%s%se+%d", sign, mantissa, length(integer_text) - 1)
    printf_text = printf(format_string("%%.%de", decimals), value)
    return when(magnitude.between(1e16, 1e37) & (decimals > 14), exact_text).otherwise(
        printf_text
    )


def double_text(value: Column) -> Column:
    """Format a double using its shortest round-trip representation.

    Zero and magnitudes in [1e-4, 1e16) use fixed-point notation with at least one decimal place.
    Other values use scientific notation, e.g. ``5e-05``. A plain cast is not enough because it can
    produce extra digits before Java 19.
    """
    magnitude = F.abs(value)

    def keep_if_round_trips(text: Column) -> Column:
        return when(text.try_cast("double") == value, text)

    def try_nearest_or_rounded_up(text: Column) -> Column:
        # The spacing between doubles is twice as wide above a power of two, so the rounded-up
        # candidate may round-trip even when the nearest one does not.
        last_digit_pos = instr(text, "e") - 1
        incremented_digit = translate(
            substring(text, last_digit_pos, 1), "012345678", "123456789"
        )
        return coalesce(
            keep_if_round_trips(text),
            keep_if_round_trips(overlay(text, incremented_digit, last_digit_pos)),
        )

    def keep_first_round_trip(acc: Column, decimals: Column) -> Column:
        return coalesce(
            acc, let(_format_scientific(value, decimals), try_nearest_or_rounded_up)
        )

    def apply_notation(scientific: Column) -> Column:
        fixed_point = _strip_trailing_zeros(
            scientific.try_cast("decimal(38,21)").cast("string")
        )
        return when((magnitude >= 1e-4) & (magnitude < 1e16), fixed_point).otherwise(
            regexp_replace(scientific, r"\.?0*e", "e")
        )

    # Stripping trailing zeros from 15 digits covers all shorter forms, except for subnormals.
    decimals_to_try = sequence(
        when(magnitude < sys.float_info.min, 0).otherwise(14), lit(16)
    )
    six_decimal_value = value.try_cast("decimal(16,6)")
    in_fast_path_range = (magnitude >= 1e-4) & (
        magnitude < _SIX_DECIMAL_PRECISION_LIMIT
    )
    return (
        when(isnan(value), "nan")
        .when(value == float("inf"), "inf")
        .when(value == float("-inf"), "-inf")
        .when(value == 0, value.cast("string"))
        .when(
            in_fast_path_range & (six_decimal_value.cast("double") == value),
            _strip_trailing_zeros(six_decimal_value.cast("string")),
        )
        .otherwise(
            aggregate(
                decimals_to_try,
                lit(None).cast("string"),
                keep_first_round_trip,
                apply_notation,
            )
        )
    )


def number_text(written: Column) -> Column:
    """Format a JSON number: ``300`` -> ``300``, ``2.50`` -> ``2.5``, ``1e2`` -> ``100.0``."""
    return (
        when(written == "-0", "0")
        .when(written.rlike(rf"^(?:-?\d+|{_CANONICAL_NUMBER_PATTERN})$"), written)
        .when(written.rlike(_EPOCH_MICROSECONDS), _strip_trailing_zeros(written))
        .when(written != "null", let(written.try_cast("double"), double_text))
    )


def format_number_list(written: Column) -> Column:
    """Format a JSON array of numbers and nulls as ``[1, 2.5, None]``.

    Monitors send short decimals, so most arrays need at most a space after each comma, and most
    others only need trailing zeros stripped. Arrays with exponents or other edge cases are
    formatted element by element.
    """

    def is_canonical(separator: str) -> Column:
        return written.rlike(
            rf"\A\[(?:{_CANONICAL_NUMBER_PATTERN}{separator})*+{_CANONICAL_NUMBER_PATTERN}\]"
        )

    return (
        when(is_canonical(", "), written)
        .when(is_canonical(","), _add_spaces_after_commas(written))
        .when(written.isNotNull(), let(written, _reformat_number_list))
    )


def _add_spaces_after_commas(text: Column) -> Column:
    return replace(text, lit(","), lit(", "))


def _reformat_number_list(written: Column) -> Column:
    has_edge_case = (
        written.rlike(_NEEDS_ELEMENTWISE_FORMATTING)
        | written.contains("0.0000")
        | written.contains("-0,")
        | written.contains("-0 ")
        | written.endswith("-0]")
    )
    elements = regexp_extract_all(written, lit(r"[-+.\w]+"), 0)
    elementwise_text = array_join(transform(elements, number_text), ", ", "None")
    compact_text = _strip_trailing_zeros(replace(written, lit(" ")))
    fast_path_text = replace(
        _add_spaces_after_commas(compact_text), lit("null"), lit("None")
    )
    return when(has_edge_case, concat(lit("["), elementwise_text, lit("]"))).otherwise(
        fast_path_text
    )


def number_list_length(written: Column) -> Column:
    """Count the elements of a JSON number array without parsing them. Returns 0 for null input."""
    sentinel_pos = find_in_set(lit("end"), concat(written, lit(",end")))
    return when(written.rlike(r"\w"), sentinel_pos - 1).otherwise(0).cast("long")


def parse_number_list(text: Column) -> Column:
    """Parse the output of :func:`format_number_list` into an array of doubles."""
    elements = split(btrim(text, lit("[]")), ",").try_cast("array<double>")
    return when(text == "[]", array().cast("array<double>")).otherwise(elements)
