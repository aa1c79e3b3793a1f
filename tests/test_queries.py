"""Tests that every exact query matches its brute-force and SQL reference implementations."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import duckdb
import pytest

from pulseloom.plans import sql
from pulseloom.plans.catalog import QUERIES
from tests.support import (
    LARGE_SCALE_CONF,
    TABLE_SCHEMAS,
    assert_rows_equal,
    collect_sorted_rows,
)

# Floating-point sums depend on summation order.
QUERY_TOLERANCES = {"signal_minute_trends": 1e-10, "signal_resample": 1e-10}
# These queries have no single expected result and are tested in other modules.
NON_EXACT_QUERIES = {
    "approx_arrival_lag",
    "approx_busiest_beds",
    "approx_daily_distincts",
    "approx_sample_quantiles",
    "channel_separation",
    "cycle_rates",
    "frame_quality_model",
    "pseudonymous_export",
    "unit_inference",
}
# Maps each scenario to its dataset fixture and the Spark session config for its queries.
SCENARIOS = {
    "sample": ("sample", {}),
    "awkward": ("awkward", {}),
    "awkward_as_if_huge": ("awkward", LARGE_SCALE_CONF),
    "empty": ("empty", {}),
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since one query on so few rows leaves most cores idle."""
    sessions = {situation: spark.newSession() for situation in SCENARIOS}
    for situation, (_, conf) in SCENARIOS.items():
        for key, value in conf.items():
            sessions[situation].conf.set(key, value)

    def submit_query(name, situation):
        folder = request.getfixturevalue(SCENARIOS[situation][0]).folder
        return pool.submit(lambda: QUERIES[name](sessions[situation], folder).toArrow())

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["name"], case["situation"]): submit_query(**case) for case in cases
        }
        pool.shutdown(cancel_futures=True)


def run_sql(folder, query_name):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(sql.build_statement(query_name)).to_arrow_table()


@pytest.mark.parametrize("situation", SCENARIOS)
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in NON_EXACT_QUERIES]
)
def test_query_matches_reference(request, results, name, situation):
    model = request.getfixturevalue(SCENARIOS[situation][0])
    reference_module = QUERIES[name].__module__.replace(
        "pulseloom.plans", "tests.brute_force"
    )
    result = results.pop((name, situation)).result()
    assert_rows_equal(
        result,
        getattr(import_module(reference_module), name)(model),
        QUERY_TOLERANCES.get(name, 0.0),
    )

    if situation == "sample" and name in sql.SQL_QUERY_NAMES:
        sql_result = run_sql(model.folder, name)
        assert result.column_names == sql_result.column_names
        assert_rows_equal(result, collect_sorted_rows(sql_result))
