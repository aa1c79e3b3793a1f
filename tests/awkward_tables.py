"""Generate small random tables dense in edge cases: ties, boundary values, nulls and duplicates.

All patients, identifiers and malformed payloads are synthetic test data.
"""

from __future__ import annotations

import json
import random
from pathlib import Path

from tests.support import DAY, HOUR, MINUTE, SECOND, parse_timestamp, write_tables

# The night daylight saving time ended in the UK.
BASE_TIME = parse_timestamp("2024-10-26T22:59:58")

BEDS = [
    "W1^BED-01",
    "W1^BED-02",
    "w1^bed-02",
    "W1^BED-11",
    "W2^BED-3",
    "unknown",
    "",
    "Ü^É",
]
UNLISTED_BEDS = [
    "W1^BED-0",
    " W1^BED-01",
    "W1^BED-012",
    "W1^BED-21",
    "W9^X",
    "^^",
    "W1BED02",
]
SOURCES = ["gas", "gas.module", "../up", "a\0b", "x" * 300, "a:b=c%41+"]
UNITS = [
    "L/min",
    "kPa",
    "module.kPa",
    "µV",
    " mv ",
    '"H2O',
    "a,b",
    "a\r\nb\rc\n",
    "\\",
    "None",
    "",
]
REVIEW_LABELS = ["clean", "", "flat", None]
RATES = ["5", "62.5", "300.0", "300", "0", "-1", "1e-300", "0.1"]
IDENTIFIERS = ["007", "7", "#1", 'a"b', "a,b", "x\r\ny", "", None]
EDGE_CASE_VALUES = [
    *("null", "true", "7", "7.50", '""', '"300"'),
    *("[]", "[1, 2]", '{"a": [1, "b"]}', "NaN"),
]
EDGE_CASE_SAMPLES = [
    *(
        "null",
        "NaN",
        "Infinity",
        "-Infinity",
        "-0.0",
        "-0",
        "2.50",
        "1e2",
        "5E-5",
        "0.00001",
    ),
    *(
        "3.4028235e38",
        "1.7e308",
        "0.30000000000000004",
        "12345678901234567890",
        "1e999",
    ),
]
EDGE_CASE_TIMES = [
    "0",
    "0.0",
    "-1",
    "-0.5",
    "1e-7",
    "1729983600000",
    "-62135596800",
    "253402300799",
]
EXTRA_KEYS = [
    '"un\\u0069t": "%"',
    '"device": {"unit": "x"}',
    '"Unit": 1',
    '"note": "[1] \\" |"',
]
EDGE_CASE_LIST_FIELDS = [
    "",
    "[]",
    "[5]",
    '"[None, nan, -inf, 5e-05]"',
    '"[1,2]"',
    "[ ]",
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "17",
    "[]",
    "{bad",
    "{'observationTime': 5}",
    "{}",
]


class _DataGenerator(random.Random):
    """Samples values from small pools so that ties and key collisions are frequent."""

    def mostly(self, default, *alternatives, chance=0.15):
        return self.choice(alternatives) if self.random() < chance else default

    def moment(self) -> int:
        coarse_offset = self.choice([0, 0, 0, MINUTE, HOUR, 2 * HOUR, DAY, -DAY])
        fine_offset = self.randrange(8) * SECOND + self.mostly(
            0, 1, -1, 200_000, 500_000
        )
        return BASE_TIME + coarse_offset + fine_offset

    def start(self) -> int | None:
        lookback = self.mostly(0, 7 * DAY, 364 * DAY, 364 * DAY, 500 * DAY, chance=0.3)
        return self.mostly(self.moment() - lookback, None, chance=0.05)

    def recorded(self) -> int | None:
        return self.mostly(self.moment() + self.choice([-DAY, 0, 0, DAY]), None)

    def samples(self) -> str:
        count = self.choice([0, 1, 2, 5, 10, 10])
        if self.random() < 0.25:
            items = [self.choice(["0", "0.0", "-0.0"]) for _ in range(count)]
        else:
            items = [
                f"{self.randint(-300, 300) / 100:.{self.randrange(4)}f}"
                for _ in range(count)
            ]
        items = [self.mostly(item, *EDGE_CASE_SAMPLES, chance=0.04) for item in items]
        return "[{}]".format(self.choice([",", ", ", " ,\n "]).join(items))

    def body(self) -> str | None:
        def to_json(value):
            return json.dumps(value, ensure_ascii=self.random() < 0.5)

        seconds = (self.moment() + self.mostly(0, 100_000, 100_001, 30 * DAY)) / SECOND
        time_json = self.choice(
            [f"{seconds}", f"{seconds:.9f}", f"{seconds:.15E}", f"{int(seconds)}"]
        )
        samples_json = self.mostly(
            self.samples(), "null", '""', "5", '[1, "2"]', "[[1]]", chance=0.05
        )
        bed = self.mostly(self.choice([BEDS[0]] * 4 + BEDS), *UNLISTED_BEDS, "W7^EMPTY")
        fields = {
            "mappedLocationString": to_json(bed),
            "observationTime": self.mostly(time_json, *EDGE_CASE_TIMES, chance=0.05),
            "sourceSystem": to_json(self.mostly("monitor", *SOURCES)),
            "unit": to_json(self.mostly("mV", *UNITS, chance=0.25)),
            "samplingRate": self.mostly("10", *RATES),
            "numericValues": f'{{"state": {{"value": 1}}, "value": {samples_json}}}',
        }
        members = [
            f'"{key}":{self.mostly(value, *EDGE_CASE_VALUES, chance=0.03)}'
            for key, value in fields.items()
            if self.random() > 0.03
        ]
        members += self.sample(EXTRA_KEYS, self.mostly(0, 1, 2))
        self.shuffle(members)
        payload = "{" + self.choice([",", ", ", ",\n"]).join(members) + "}"
        mutations = [
            payload[:-9],
            f"{payload} x",
            payload * 2,
            f"[{payload}]",
            f" {payload}\n",
        ]
        return self.mostly(payload, *mutations, *MALFORMED_BODIES, chance=0.08)

    def messages(self, count: int) -> list[tuple]:
        bodies = []
        for _ in range(count):
            bodies.append(
                self.choice(bodies) if bodies and self.random() < 0.1 else self.body()
            )
        arrival_times = sorted(
            self.moment() + self.choice([0, 0, 5 * MINUTE]) for _ in bodies
        )
        message_ids = sorted(self.sample(range(-(10**6), 10**12), count))
        rows = [
            (
                message_id,
                self.mostly(received_at, self.moment()),
                self.choice(["g1", "G1", "", None]),
                body,
            )
            for message_id, received_at, body in zip(
                message_ids, arrival_times, bodies, strict=True
            )
        ]
        return self.sample(rows, count)

    def stays(self, num_visits: int, num_locations: int) -> list[tuple]:
        rows = [
            (
                self.mostly(self.randrange(num_visits + 2), None, chance=0.03),
                self.mostly(
                    self.choice([0, self.randrange(num_locations)]),
                    None,
                    999,
                    chance=0.05,
                ),
                self.start(),
                self.mostly(self.moment(), None, chance=0.1),
                self.recorded(),
            )
            for _ in range(num_visits * 3 // 2)
        ]
        return rows + self.choices(rows, k=8)

    def earlier_line(self) -> str:
        fields = [
            self.mostly(
                f"{self.randrange(12):03}", "", '"a,b"', '"a""b"', 'a"b', '""', "x\r\ny"
            ),
            self.mostly(f"M{self.randrange(12)}", "", "007"),
            self.mostly("mV", "", " µV ", '"a\r\nb"', '"a"b'),
            self.mostly("300", "", "62.5", "nan", "-inf", "+5", "05", '"50"', "NaN"),
            self.mostly(
                f"{self.moment() / SECOND}",
                "",
                "0",
                "-0.0",
                "1e12",
                "inf",
                "1.7299836e9",
            ),
            self.mostly('"[1, 2.5]"', *EDGE_CASE_LIST_FIELDS),
        ]
        line = ",".join(fields)
        return self.mostly(
            line, "", line[:-4], line * 2, f"{line},", f"{line}\n", chance=0.1
        )


def write_edge_case_tables(data_dir: Path, seed: int, message_count: int = 700) -> str:
    """Generate all input tables from ``seed`` and write them to ``data_dir``."""
    gen = _DataGenerator(seed)
    num_patients, num_visits = 30, 60
    locations = [*BEDS, BEDS[1], None]
    file_names = [
        *(
            f"2024-10-2{day}.{n:03}.monitor.mV.csv"
            for day in (6, 7)
            for n in range(0, num_visits, 4)
        ),
        *("", "..", "../out.csv", "~x.csv", "y" * 300, "a.gz", "_a:b"),
    ]
    lines = [
        (gen.choice([file_names[0], gen.choice(file_names)]), gen.earlier_line())
        for _ in range(250)
    ]
    messages = gen.messages(message_count)
    return write_tables(
        data_dir,
        frame_messages=messages,
        patient_mrn=[
            (
                n,
                gen.mostly(f"M{n}", *IDENTIFIERS, chance=0.4),
                gen.choice([f"M{n // 3}", "7", "", None]),
            )
            for n in range(num_patients)
        ],
        hospital_visit=[
            (
                n,
                gen.mostly(n % num_patients, None, 999, 0, chance=0.1),
                gen.mostly(f"{n:03}", *IDENTIFIERS, chance=0.3),
                gen.start(),
                gen.recorded(),
            )
            for n in range(num_visits)
        ],
        location_visit=gen.stays(num_visits, len(locations)),
        bed_location=[*enumerate(locations), (100, "W7^EMPTY")],
        bed_lookups=[
            (
                n,
                gen.choice([BEDS[0]] * 5 + locations + UNLISTED_BEDS[:2]),
                gen.start(),
                gen.start(),
            )
            for n in range(150)
        ],
        prior_exports=[
            (n * 1000, *line) for n, line in enumerate(lines + gen.choices(lines, k=30))
        ],
        frame_reviews=[
            (n, gen.mostly(gen.choice(messages)[0], None, 1), gen.choice(REVIEW_LABELS))
            for n in range(400)
        ],
    )
