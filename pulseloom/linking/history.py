"""Build the bed history, which maps beds to patient visits."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from pulseloom.operators.joins import lookup_join, salted_join
from pulseloom.sources.hospital import HospitalTables
from pulseloom.storage import materialize

# Column order sets match precedence: the visit with the greatest struct of these columns is chosen.
MATCHED_VISIT_COLUMNS = (
    "valid_from",
    "hospital_visit_id",
    "mrn_id",
    "mrn",
    "nhs_number",
    "csn",
)


def patient_visits(hospital: HospitalTables) -> DataFrame:
    """Join each visit to its patient identifiers. ``csn`` is the visit's contact serial number."""
    column_mapping = {"encounter": "csn", "stored_from": "visit_stored_from"}
    visits_df = hospital.visits.withColumnsRenamed(column_mapping)
    return _skew_aware_join(hospital, visits_df, hospital.patients, "mrn_id")


def visit_stays(hospital: HospitalTables) -> DataFrame:
    """Join each stay to its visit and patient.

    ``visible_from`` is the time by which both the stay and its visit had been recorded; null means
    always visible.
    """
    return _join_visits(hospital, hospital.stays)


def bed_history(hospital: HospitalTables) -> DataFrame:
    """Join each stay to its visit, patient and bed name.

    Rows with a null or unmatched join key are dropped. Duplicate stays are kept, and no time filter
    is applied.
    """
    # Join beds first: after HospitalTables.at_beds, this filters out most stays.
    stays_with_bed_df = _skew_aware_join(
        hospital, hospital.stays, hospital.locations, "location_id", lookup_join
    )
    return _join_visits(hospital, stays_with_bed_df)


def candidate_visits(hospital: HospitalTables) -> DataFrame:
    """Return the bed history rows eligible for matching: those with a bed name and a start time."""
    return bed_history(hospital).where(
        "location_string IS NOT NULL AND valid_from IS NOT NULL"
    )


class VisitHistory:
    """Provides candidate visits for matching by joining the hospital tables on demand."""

    def __init__(self, hospital: HospitalTables) -> None:
        self._hospital = hospital

    def candidates(self, beds: DataFrame | None) -> DataFrame:
        """Those of all beds, or at least those of each ``location_string`` in ``beds``."""
        tables = self._hospital if beds is None else self._hospital.at_beds(beds)
        return candidate_visits(tables).select(
            "location_string", *MATCHED_VISIT_COLUMNS, "visible_from"
        )


class CachedVisitHistory(VisitHistory):
    """Streaming variant that joins the tables once and caches the subset for beds seen so far.

    Each micro-batch reads only that subset, unless a known bed sends frames for the first time.
    """

    def __init__(self, hospital: HospitalTables) -> None:
        super().__init__(hospital)
        self._beds = hospital.locations.select("location_string").limit(0)
        self._at_beds: DataFrame | None = None

    def candidates(self, beds: DataFrame | None) -> DataFrame:
        if beds is None:
            return super().candidates(None)
        known_beds_df = self._hospital.at_beds(beds).locations.select("location_string")
        new_beds_df = known_beds_df.subtract(self._beds)
        if self._at_beds is None or not new_beds_df.isEmpty():
            self._beds = materialize(self._beds.union(new_beds_df))
            self._at_beds = materialize(
                lookup_join(self._whole, self._beds, ["location_string"])
            )
        return self._at_beds

    @cached_property
    def _whole(self) -> DataFrame:
        return materialize(super().candidates(None))


def _join_visits(hospital: HospitalTables, stays: DataFrame) -> DataFrame:
    return (
        _skew_aware_join(hospital, stays, patient_visits(hospital), "hospital_visit_id")
        .selectExpr("*", "greatest(stored_from, visit_stored_from) AS visible_from")
        .drop("stored_from", "visit_stored_from")
    )


def _skew_aware_join(
    hospital: HospitalTables,
    df: DataFrame,
    side: DataFrame,
    key: str,
    skew_join_fn: Callable = salted_join,
) -> DataFrame:
    """Inner join on ``key``, using ``skew_join_fn`` for large hospitals to handle key skew.

    A single waiting area or placeholder patient can account for a third of all rows.
    """
    if hospital.is_large:
        return skew_join_fn(df.dropna(subset=key), side, [key])
    return df.join(side, key)
