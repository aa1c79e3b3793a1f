"""Tests for body validation, decoding and number formatting. Malformed bodies are synthetic."""

import json
import math
import random
import struct
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pulseloom.operators.bodies import FAST_PATH_BODY_PATTERN
from pulseloom.operators.frames import (
    extract_beds_and_times,
    first_copies,
    parse_messages,
    parse_valid_frames,
)
from pulseloom.operators.records import with_payload_text
from tests.brute_force.model import decode, get_fields
from tests.support import (
    assert_rows_equal,
    body,
    parse_timestamp,
    messages,
    get_query_plan,
    collect_sorted_rows,
)

DECODED_COLUMNS = """
    location_string source_system unit sampling_rate observed_at samples sample_count
    time_text rate_text samples_text
"""


def with_samples(text: str) -> str:
    return body(samples=["here"]).replace('"here"', text)


def assert_decoding_matches_reference(spark, bodies):
    expected = [
        decode(SimpleNamespace(message_id=n, body=text))
        for n, text in enumerate(bodies)
    ]
    parsed_df = with_payload_text(parse_messages(messages(spark, bodies)))
    expected_statuses = [
        get_fields(message, "message_id body status") for message in expected
    ]
    assert_rows_equal(
        parsed_df.select("message_id", "body", "status"), expected_statuses
    )
    expected_valid = [
        get_fields(frame, f"message_id {DECODED_COLUMNS}")
        for frame in expected
        if frame.status == "ok"
    ]
    assert_rows_equal(
        parsed_df.where("status = 'ok'").select("message_id", *DECODED_COLUMNS.split()),
        expected_valid,
    )
    beds_and_times = set(
        collect_sorted_rows(extract_beds_and_times(messages(spark, bodies)))
    )
    assert beds_and_times >= {
        (f.location_string, f.observed_at) for f in expected if f.status == "ok"
    }


@pytest.mark.parametrize(
    ("status", "bodies"),
    {
        "malformed_json": [
            *(None, "", "null", "[]", "{bad", f"[{body()}]", body() + " x", body() * 2),
            *(
                body().replace('"', "'"),
                body()[:-1] + ",}",
                body().replace("mV", "m\nV"),
            ),
            *map(
                with_samples,
                ["01", "1.", ".5", "+1", "1,", "1 2", "nan", "+Infinity", "--1"],
            ),
        ],
        "missing_time": ["{}", body(time=None), body(without=["observationTime"])],
        "bad_time": [
            body(time=t) for t in ("17", True, 1704196800000, math.nan, math.inf, [1])
        ],
        "zero_time": [body(time=0), body(time=-0.0), body(time=0, numericValues=None)],
        "bad_payload": [
            *(
                body(numericValues=wrapper)
                for wrapper in (None, [1.0], "x", 5, {"value": ""})
            ),
            *(body(samples=items) for items in (["1"], [True], [[1]], [{}])),
            *(body(samplingRate=rate) for rate in ("300", False, [])),
        ],
        "ok": [
            *(
                f"\n {body()}\t",
                body(bed=None),
                body(time=-1),
                body(samplingRate=math.nan),
            ),
            *(body(numericValues=wrapper) for wrapper in ("", {}, {"value": None})),
            '{"observationTime": null, "observationTime": 5, "x": {"samplingRate": "no"}}',
        ],
    }.items(),
)
def test_assigns_validation_status(spark, status, bodies):
    status_df = parse_messages(messages(spark, bodies)).select("body", "status")
    assert_rows_equal(status_df, [(text, status) for text in bodies])


def test_defaults_apply_only_to_absent_keys(spark):
    label_keys = ["mappedLocationString", "sourceSystem", "unit"]
    bodies = [
        body(without=label_keys),
        body(**dict.fromkeys(label_keys)),
        body(bed=7, unit={"a": [1]}),
    ]
    frames_df = parse_valid_frames(messages(spark, bodies))
    assert_rows_equal(
        frames_df.select("message_id", "location_string", "source_system", "unit"),
        [
            (0, "unknown", None, ""),
            (1, None, None, None),
            (2, "7", "monitor", '{"a":[1]}'),
        ],
    )


def test_time_rounds_to_the_nearest_microsecond(spark):
    times = {1704196800.9999996: "2024-01-02T12:00:01", -0.25: "1969-12-31T23:59:59.75"}
    frames_df = parse_valid_frames(messages(spark, [body(time=time) for time in times]))
    assert_rows_equal(
        frames_df.select("observed_at"),
        [(parse_timestamp(text),) for text in times.values()],
    )


def test_common_json_formats_use_the_fast_path(spark):
    frame = json.loads(
        body(check=5, numericValues={"value": [1, 0.25], "state": "set"})
    )
    bodies = [body(), body(without=["unit"]), json.dumps(frame, separators=(",", ":"))]
    assert (
        messages(spark, bodies)
        .where(~col("body").rlike(FAST_PATH_BODY_PATTERN))
        .isEmpty()
    )


def test_duplicate_payload_keys_use_the_last_value(spark):
    wrappers = [
        '{"value":[1,2]}',
        '{"value":[3.50]}',
        '{"state":1}',
        '{"value":[4],"value":[5.0]}',
    ]
    bodies = [
        f'{{"numericValues":{first},"observationTime":1,"numericValues":{second}}}'
        for first in wrappers
        for second in wrappers
    ]
    assert_decoding_matches_reference(spark, bodies)


def test_bodies_with_one_or_two_random_mutations(spark):
    rng = random.Random(5)
    valid_bodies = [
        body(samples=[0, -10, 0.5, 20.25], extra=True),
        body(unit="µ\\V", deep={"a": [1, "]"]}),
    ]

    def mutate(text):
        position = rng.randrange(len(text))
        insertion = rng.choice(["", *'{}[]",:\\.-+0019eE |\n\t\0 ٣'])
        return text[:position] + insertion + text[position + rng.randrange(2) :]

    mutated_once = [mutate(rng.choice(valid_bodies)) for _ in range(4000)]
    assert_decoding_matches_reference(
        spark, mutated_once + [mutate(text) for text in mutated_once]
    )


def test_number_formatting_matches_python(spark):
    rng = random.Random(6)
    doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(1000)]
    doubles += [9.892985009487028e17, -8.440514697406185e18, 3.0617315596860196e25]
    doubles += [2.0**power for power in range(-1074, 1024)]
    doubles += [
        float(f"{digit}e{power}") for digit in (1, 2, 9.5) for power in range(-8, 25)
    ]
    doubles += [rng.uniform(-1, 1) * 10 ** rng.randrange(-6, 18) for _ in range(1000)]
    literals = [json.dumps(value) for value in doubles]
    literals += [f"{value:.{rng.randrange(1, 12)}f}" for value in doubles[-1000:]]
    literals += [
        "-0",
        "-0.0",
        "0.00",
        "1E2",
        "2.50",
        "1e999",
        "1e-999",
        "1" * 30,
        "-Infinity",
    ]
    bodies = [
        with_samples(text).replace('Rate": 300', f'Rate": {text}') for text in literals
    ]
    assert_decoding_matches_reference(spark, bodies)


def test_very_long_bodies(spark):
    bodies = [
        body(samples=[1.5] * 200_000),
        body(samples=[1.5, None] * 100_000),
        body(unit='"' * 200_000, **{f"key{n}": n for n in range(20_000)}),
        body(**{f"key{n}": n for n in range(20_000)}),
        body(samples=[1.5] * 200_000)[:-2],
        "[" * 100_000 + "x",
    ]
    statuses = collect_sorted_rows(
        parse_messages(messages(spark, bodies)).select("message_id", "status")
    )
    assert [status for _, status in statuses] == ["ok"] * 4 + ["malformed_json"] * 2
    assert_decoding_matches_reference(spark, bodies[:4])


def test_whitespace_in_nested_arrays_and_duplicate_payload_keys(spark):
    wrapper = '"numericValues":{"value":%s}'
    bodies = [
        f'{{"observationTime":1,"unit":{{"a":[1,{space}2],"b":"\\n"}}}}'
        for space in "\n\t\r"
    ]
    bodies += [
        f'{{"observationTime":1,{wrapper % first},{wrapper % last}}}'
        for first, last in [
            ("[1,,2]", "[1]"),
            ("[1]", "[1,,2]"),
            ("[1,2]", "[3]"),
            ("[1]", "null"),
        ]
    ]
    assert_decoding_matches_reference(spark, bodies)


def test_long_numbers_long_keys_and_deep_nesting_are_valid(spark):
    long_number = "0." + "1" * 3000
    members = [
        f'"n": {long_number}',
        f'"numericValues": {{"value": [{long_number}, 1]}}',
        f'"{"k" * 60_000}": 1',
        f'"{"é" * 30_000}\\u00e9\\"": {{"{"k" * 60_000}": []}}',
        f'"nest": {"[" * 1500}"x"{"]" * 1500}',
    ]
    bodies = [
        f"{body(unit=unit)[:-1]}, {member}}}"
        for member in members
        for unit in ("mV", None)
    ]
    status_df = parse_messages(messages(spark, bodies)).select("message_id", "status")
    assert_rows_equal(
        status_df, [(message_id, "ok") for message_id in range(len(bodies))]
    )
    assert_decoding_matches_reference(spark, bodies[:4])


# Only these characters have a single compact JSON form; others can be escaped in several ways.
_PLAIN_TEXT = st.text(
    st.characters(min_codepoint=0x20, max_codepoint=0xD7FF), max_size=4
)
_SCALARS = st.none() | st.booleans() | st.integers() | st.floats() | _PLAIN_TEXT
_VALUES = st.text() | st.recursive(
    _SCALARS,
    lambda inner: st.lists(inner) | st.dictionaries(_PLAIN_TEXT, inner),
    max_leaves=4,
)
_FRAMES = st.fixed_dictionaries(
    {"observationTime": st.floats(-1e11, 1e12) | _VALUES},
    optional={
        **dict.fromkeys(
            ["mappedLocationString", "sourceSystem", "unit", "other"], _VALUES
        ),
        "samplingRate": _SCALARS,
        "numericValues": st.fixed_dictionaries(
            {"value": st.lists(st.floats()) | _VALUES}
        ),
    },
)


@settings(
    max_examples=30,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(frames=st.lists(_FRAMES, min_size=60, max_size=60))
def test_arbitrary_json_objects(spark, frames):
    dump_options = [{"indent": 1}, {"ensure_ascii": False, "separators": (",", ":")}]
    assert_decoding_matches_reference(
        spark, [json.dumps(f, **kwargs) for f in frames for kwargs in dump_options]
    )


def test_object_valued_label_round_trips_as_json(spark):
    unit = {"\U0001f600\x1f": [math.inf, 'a "|" b', [1, 2.5]]}
    ((text,),) = collect_sorted_rows(
        parse_valid_frames(messages(spark, [body(unit=unit)])).select("unit")
    )
    assert json.loads(text) == unit


def test_deduplication_keeps_the_lowest_id_of_identical_bodies(spark):
    bodies = [body(), body() + " ", body(), body(time=5), body()]
    deduplicated_df = first_copies(parse_valid_frames(messages(spark, bodies)))
    assert_rows_equal(deduplicated_df.select("message_id"), [(0,), (1,), (3,)])


def test_extracts_beds_and_times_without_parsing_samples(spark):
    extracted_df = extract_beds_and_times(messages(spark, [body()]).repartition(1))
    assert "json_array_length" not in get_query_plan(extracted_df, "extended")
    assert_rows_equal(extracted_df, [("A", parse_timestamp("2024-01-02T12:00:00.5"))])
