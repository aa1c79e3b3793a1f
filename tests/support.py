"""Helpers for building test tables and comparing results. Timestamps are integer epoch microseconds."""

from __future__ import annotations

import hashlib
import io
import json
import math
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pulseloom import tuning
from pulseloom.sources import schemas

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# These low thresholds let a few hundred rows exercise the code paths for large, skewed inputs.
LARGE_SCALE_CONF = {
    tuning.BROADCAST_BYTES.key: "-1",
    tuning.MAX_FULL_HISTORY_STAYS.key: "0",
    tuning.MAX_UNSPLIT_GROUP_ROWS.key: "2",
    tuning.MAX_UNSPLIT_FILE_BYTES.key: "300",
    tuning.PAGE_ROWS.key: "5",
    tuning.LINKS_PER_TASK.key: "50",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}

TABLE_SCHEMAS = {
    schema.name: schema
    for schema in vars(schemas).values()
    if isinstance(schema, schemas.TableSchema)
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_timestamp(text: str) -> int:
    """Parse an ISO 8601 timestamp as UTC and return microseconds since the epoch."""
    since_epoch = datetime.fromisoformat(text).replace(
        tzinfo=UTC
    ) - datetime.fromtimestamp(0, UTC)
    return since_epoch // timedelta(microseconds=1)


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def body(bed="A", time=1704196800.5, samples=(1.0, -2.5), without=(), **fields) -> str:
    """Build a valid JSON message body, overriding ``fields`` and omitting keys in ``without``."""
    frame = {
        "mappedLocationString": bed,
        "observationTime": time,
        "sourceSystem": "monitor",
        "unit": "mV",
        "samplingRate": 300,
        "numericValues": {"value": list(samples)},
        **fields,
    }
    return json.dumps(
        {key: value for key, value in frame.items() if key not in without}
    )


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build the named input table, padding short rows with nulls."""
    columns = TABLE_SCHEMAS[name].columns
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip_longest(columns, row)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_message_rows(
    bodies: Iterable[str | None], first_id=0, received="2024-01-02T12:00:05"
) -> list:
    return [
        (n, parse_timestamp(received), "gateway", text)
        for n, text in enumerate(bodies, first_id)
    ]


def messages(spark: SparkSession, bodies: Iterable[str | None], **kwargs) -> DataFrame:
    """Build a DataFrame of messages with the given bodies and sequential IDs."""
    return spark.createDataFrame(
        make_arrow_table("frame_messages", make_message_rows(bodies, **kwargs))
    )


def write_landing_file(folder: Path, rows: Iterable[tuple]) -> None:
    """Atomically add a Parquet file of messages to a landing folder."""
    folder.mkdir(exist_ok=True)
    name = f"{len(list(folder.iterdir()))}.parquet"
    pq.write_table(make_arrow_table("frame_messages", rows), folder / f"_{name}")
    (folder / f"_{name}").rename(folder / name)


def read_files(folder: Path) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in folder.iterdir()}


def get_modification_times(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def count_shuffles_with_column(column: str, df: DataFrame) -> int:
    """Count the shuffles in the query plan whose input includes ``column``."""
    exchanges = re.findall(
        r"\(\d+\) Exchange\nInput .*", get_query_plan(df, "formatted")
    )
    return sum(bool(re.search(rf"\b{column}#", exchange)) for exchange in exchanges)


def to_plain_records(table: pa.Table) -> list[dict]:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, names=table.column_names).to_pylist()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a result as tuples in a deterministic order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(
        (tuple(row.values()) for row in to_plain_records(table)), key=_sort_key
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (v is not None, v) for v in row if not isinstance(v, float | list | None)
    ]
    return (
        tuple(value is None for value in row),
        exact_values,
        [v for v in row if isinstance(v, float)],
    )


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance) for a, e in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[tuple], tolerance=0.0
) -> None:
    """Assert that a result contains exactly the expected rows, ignoring order."""
    actual = collect_sorted_rows(result)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip_longest(actual, expected):
        assert actual_row == expected_row or _values_match(
            actual_row, expected_row, tolerance
        ), (
            f"{len(actual)} rows for {len(expected)} expected; first difference:\n"
            f"got    {actual_row!r:.600}\nwanted {expected_row!r:.600}"
        )
