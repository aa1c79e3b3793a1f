"""Suggest corrections for misspelt bed names using fuzzy matching."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pulseloom.operators.columns import summarize
from pulseloom.storage import materialize

_NORMALIZED_NAME_SQL = (
    "lower(regexp_replace(location_string, '[^A-Za-z0-9]', '')) AS plain"
)


def suggest_bed_names(frames: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the frame count and closest known name for each bed name missing from ``locations``.

    Names are normalized to lowercase ASCII letters and digits before comparison. Known names at an
    edit ``distance`` of 0, or 1 if there are none, are the ``candidates``. The first candidate in
    code point order is the ``suggestion``.
    """
    known_names = locations.select("location_string").distinct()
    frame_counts = summarize(frames, ["location_string"], frames="count(*)").dropna()
    unmatched = frame_counts.join(
        known_names.hint("merge"), "location_string", "left_anti"
    )
    unknown_names = materialize(unmatched.selectExpr("*", _NORMALIZED_NAME_SQL))
    known_spellings = summarize(
        known_names.selectExpr("*", _NORMALIZED_NAME_SQL).where("plain != ''"),
        ["plain"],
        name="min(location_string)",
        names="count(*)",
    )
    candidates = _join_within_one_edit(
        unknown_names.select("plain").where("plain != ''").distinct(), known_spellings
    )
    per_distance = summarize(
        candidates, ["plain", "distance"], name="min(name)", names="sum(names)"
    )
    best_matches = summarize(
        per_distance, ["plain"], best="min(struct(distance, name, names))"
    )
    return unknown_names.join(best_matches, "plain", "left").selectExpr(
        "location_string",
        "frames",
        "best.name AS suggestion",
        "best.distance",
        "nvl(best.names, 0) AS candidates",
    )


def _join_within_one_edit(
    unknown_names: DataFrame, known_spellings: DataFrame
) -> DataFrame:
    """Join each normalized name (``plain``) to the known spellings within edit distance 1.

    Two names are within one edit if and only if they share a pattern formed by replacing one
    character with a wildcard or inserting one. These patterns are the join key. A wildcard matches
    one of 36 characters or nothing, so at most 37 names share a key, however similar a ward's bed
    names are.
    """
    wildcard_patterns_sql = """
        explode(flatten(transform(sequence(0, length(plain)), i -> array(
            xxhash64(left(plain, i), substr(plain, i + 1)),
            xxhash64(left(plain, i), substr(plain, i + 2)))))) AS pattern
    """
    lengths = known_spellings.selectExpr(
        "explode(sequence(length(plain) - 1, length(plain) + 1)) AS n"
    )
    length_filtered = unknown_names.selectExpr("*", "length(plain) AS n").join(
        lengths.distinct(), "n", "semi"
    )
    # Force a sort-merge join. Spark would estimate the size of the exploded patterns from the
    # compressed names, which are about 1000x smaller, and broadcast them.
    patterns = known_spellings.selectExpr(
        "plain AS spelling", "name", "names", wildcard_patterns_sql
    ).hint("merge")
    return (
        length_filtered.selectExpr("plain", wildcard_patterns_sql)
        .join(patterns, "pattern")
        .select("plain", "spelling", "name", "names")
        .distinct()
        .selectExpr("*", "levenshtein(plain, spelling, 1) AS distance")
        .where("distance >= 0")
    )
