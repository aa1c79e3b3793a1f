"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from pulseloom.session import build_session
from pulseloom.sources.hospital import HospitalTables
from tests.awkward_tables import write_edge_case_tables
from tests.brute_force.model import ReferenceModel
from tests.support import LARGE_SCALE_CONF, parse_timestamp, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "pulseloom-tests",
        {
            "spark.master": "local[8]",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "2g",
            "spark.buffer.pageSize": "1m",
            # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large UTC offset with DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_huge(spark):
    """Force the large-input code paths: slicing, paging and shuffle joins."""
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def either_scale(request, spark):
    """Run a test twice: with the default config and with the large-scale config."""
    with settings(spark, LARGE_SCALE_CONF if request.param == "as_if_huge" else {}):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with the sample data sets.", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> ReferenceModel:
    return ReferenceModel(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> ReferenceModel:
    return ReferenceModel(
        write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> ReferenceModel:
    return ReferenceModel(write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(params=["awkward", "sample", "empty"])
def any_tables(request) -> ReferenceModel:
    return request.getfixturevalue(request.param)


@pytest.fixture
def ward_tables() -> dict[str, list[tuple]]:
    """Return tables for a synthetic ward with beds A to G. Visit n has CSN 00n and MRN Mn."""
    visits = {
        1: ("2024-01-01T00:00:00", "AG"),
        2: ("2024-01-02T12:00:00", "AA"),
        3: ("2023-01-03T12:00:00", "B"),
        4: ("2024-01-02T12:00:00.2", "C"),
        5: ("2024-01-02T00:00:00", "D"),
        6: ("2024-01-02T00:00:00", "D"),
        7: (None, "E"),
    }
    return {
        "patient_mrn": [(n, f"M{n}", f"N{n}") for n in range(1, 10)],
        "hospital_visit": [
            (n, n, f"00{n}", start and parse_timestamp(start))
            for n, (start, _) in visits.items()
        ],
        "location_visit": [
            (n, ord(bed)) for n, (_, beds) in visits.items() for bed in beds
        ],
        "bed_location": [(ord(bed), bed) for bed in "ABCDEFG"],
    }


@pytest.fixture
def ward_folder(tmp_path, ward_tables) -> str:
    return write_tables(tmp_path / "ward", **ward_tables)


@pytest.fixture
def ward(spark, ward_folder) -> HospitalTables:
    return HospitalTables.read(spark, ward_folder)
