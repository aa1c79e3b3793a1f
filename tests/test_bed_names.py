"""Tests for fuzzy-match suggestions for misspelt bed names. All names are synthetic."""

import re

from pulseloom.plans.matching import unknown_location_suggestions
from tests.support import (
    assert_rows_equal,
    body,
    make_message_rows,
    get_query_plan,
    write_tables,
)


def test_known_bed_name_patterns_are_not_broadcast(spark, tmp_path):
    beds = [(n, f"WARD^BED-{n:04}") for n in range(2000)]
    frames = make_message_rows(
        [body("ward bed 0007"), body("WART^BED-0011"), body("WARD^BED-0001")]
    )
    folder = write_tables(tmp_path, bed_location=beds, frame_messages=frames)
    suggestions_df = unknown_location_suggestions(spark, folder)
    assert re.findall(r"(\w+Join) \[pattern", get_query_plan(suggestions_df)) == [
        "SortMergeJoin"
    ]
    assert_rows_equal(
        suggestions_df,
        [
            ("ward bed 0007", 1, "WARD^BED-0007", 0, 1),
            ("WART^BED-0011", 1, "WARD^BED-0011", 1, 1),
        ],
    )
