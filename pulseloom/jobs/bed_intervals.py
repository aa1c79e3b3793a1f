"""Incrementally maintain a table of the visit assigned to each bed over time."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, unix_seconds

from pulseloom.linking.history import candidate_visits
from pulseloom.operators.columns import summarize
from pulseloom.operators.joins import salted_join
from pulseloom.operators.ordered import OrderedGroups, lead_value
from pulseloom.sinks.tables import BatchTable, StateTable, Table
from pulseloom.sources.hospital import HospitalTables
from pulseloom.sources.schemas import HOSPITAL_VISIT, LOCATION_VISIT
from pulseloom.storage import materialize

INTERVAL_SCHEMA = """
    location_string string, valid_from timestamp, next_from timestamp, hospital_visit_id bigint,
    mrn string, csn string
"""


class BedIntervals:
    """The bed interval table under ``folder``, plus the visits and stays merged into it.

    Visits and stays are retained because a stay can be recorded before its visit or long after it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._visits = BatchTable(Table(spark, folder, "visits", HOSPITAL_VISIT.ddl))
        self._stays = BatchTable(Table(spark, folder, "stays", LOCATION_VISIT.ddl))
        self._intervals = StateTable(Table(spark, folder, "intervals", INTERVAL_SCHEMA))

    def read(self) -> DataFrame:
        """Return one row per bed and visit start, valid until ``next_from``, open-ended if null."""
        return self._intervals.read()

    def merge(self, increment: HospitalTables) -> None:
        """Merge the new visits and stays in ``increment``. Its other two tables must be complete.

        Intervals are recomputed only for beds affected by the new rows. The merge is idempotent,
        and the result does not depend on how rows are split into increments.
        """
        version = self._intervals.version()
        visits_df = self._visits.batch(version + 1).write(increment.visits).read()
        stays_df = self._stays.batch(version + 1).write(increment.stays).read()
        with_new_stays = replace(
            increment, stays=stays_df, visits=self._visits.read(version + 1)
        )
        with_new_visits = replace(
            increment, stays=self._stays.read(version), visits=visits_df
        )

        existing_df = self.read()
        columns = existing_df.drop("next_from").columns
        new_candidates_df = materialize(
            candidate_visits(with_new_stays)
            .select(*columns)
            .union(candidate_visits(with_new_visits).select(*columns))
        )
        affected_beds_df = new_candidates_df.selectExpr(
            "location_string", "true AS is_touched"
        ).distinct()
        flagged_df = salted_join(
            existing_df, affected_beds_df, ["location_string"], "left"
        )
        affected_df = flagged_df.where("is_touched").select(*columns)
        interval_starts_df = summarize(
            affected_df.union(new_candidates_df),
            ["location_string", "valid_from"],
            visit="max(struct(hospital_visit_id, mrn, csn))",
        ).select("location_string", "valid_from", "visit.*")
        starts_by_bed = OrderedGroups.of(
            interval_starts_df, ["location_string"], ["valid_from"]
        )
        recomputed_df = starts_by_bed.scan(next_from=lead_value("valid_from")).rows
        unchanged_df = flagged_df.where("is_touched IS NULL").drop("is_touched")
        self._intervals.write(unchanged_df.unionByName(recomputed_df), version + 1)


def split_into_increments(
    hospital: HospitalTables, num_increments: int
) -> Iterator[HospitalTables]:
    """Split visits and stays into roughly equal increments by ``stored_from``.

    Rows with a null ``stored_from`` go into the first increment.
    """
    recorded_at = coalesce(unix_seconds("stored_from").cast("double"), lit(-math.inf))
    times_df = hospital.visits.select(recorded_at.alias("at")).union(
        hospital.stays.select(recorded_at)
    )
    quantiles = times_df.approxQuantile(
        "at", [index / num_increments for index in range(1, num_increments + 1)], 0.001
    )
    bounds = [-math.inf, *quantiles[:-1], math.inf]
    for start, end in pairwise(bounds):
        in_range = (recorded_at >= start) & (recorded_at < end)
        visits_df = hospital.visits.where(in_range)
        stays_df = hospital.stays.where(in_range)
        yield replace(hospital, visits=visits_df, stays=stays_df)
