"""Queries over the hospital tables and bed lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulseloom.functions.instants import to_micros, shift_timestamp
from pulseloom.jobs.bed_intervals import BedIntervals, split_into_increments
from pulseloom.jobs.hospital_snapshot import profile_hospital, snapshot_hospital
from pulseloom.linking import history, lookups
from pulseloom.linking.matching import VisitMatcher
from pulseloom.options import DEFAULT_LOOKBACK
from pulseloom.plans.inputs import Inputs
from pulseloom.reports.hospital import check_integrity
from pulseloom.sources.hospital import HospitalTables
from pulseloom.sources.messages import feed_time_range
from pulseloom.sources.schemas import BED_LOOKUPS, FRAME_MESSAGES
from pulseloom.storage import scratch_folder

_VISIT_COLUMNS = (
    "hospital_visit_id",
    "valid_from",
    "csn",
    "mrn_id",
    "mrn",
    "nhs_number",
)
_HISTORY_COLUMNS = ("location_string", *_VISIT_COLUMNS, "admitted_at", "discharged_at")
_LOOKUP_RESULT_COLUMNS = ("hospital_visit_id", "valid_from", "mrn", "nhs_number", "csn")


def dimension_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the four hospital tables and return the snapshot's row, null and value counts."""
    snapshot = snapshot_hospital(spark, data_dir, scratch_folder(spark, "snapshot"))
    return profile_hospital(HospitalTables.read(spark, snapshot))


def dimension_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count integrity violations in the hospital tables by type."""
    return check_integrity(HospitalTables.read(spark, data_dir))


def patient_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit that has a patient, with the patient's identifiers."""
    return history.patient_visits(HospitalTables.read(spark, data_dir)).select(
        *_VISIT_COLUMNS
    )


def visit_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay that has a matching visit and patient."""
    stays_df = history.visit_stays(HospitalTables.read(spark, data_dir))
    return stays_df.select(
        "location_id", *_VISIT_COLUMNS, "admitted_at", "discharged_at"
    )


def bed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay that has a matching visit, patient and location."""
    return history.bed_history(HospitalTables.read(spark, data_dir)).select(
        *_HISTORY_COLUMNS
    )


def visits_at_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each bed whose name exactly matches a lookup request."""
    inputs = Inputs(spark, data_dir)
    filtered_tables = inputs.hospital.at_beds(inputs.table(BED_LOOKUPS))
    return history.bed_history(filtered_tables).select(*_HISTORY_COLUMNS)


def visits_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bed history for visits starting in the feed's time range or the lookback before it."""
    feed_start, feed_end = feed_time_range(
        Inputs(spark, data_dir).table(FRAME_MESSAGES)
    )
    window_start = shift_timestamp(feed_start, -to_micros(DEFAULT_LOOKBACK))
    return bed_history(spark, data_dir).where(
        col("valid_from").between(window_start, feed_end)
    )


def visit_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all visits that match each lookup request, ranked most recent first."""
    inputs = Inputs(spark, data_dir)
    candidates_df = lookups.find_visit_candidates(
        inputs.table(BED_LOOKUPS), inputs.hospital
    )
    return candidates_df.select("lookup_id", "candidate_no", *_LOOKUP_RESULT_COLUMNS)


def latest_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest matching visit for each lookup request, or nulls if there is none."""
    inputs = Inputs(spark, data_dir)
    requests_df = inputs.table(BED_LOOKUPS)
    matcher = VisitMatcher(inputs.hospital).narrowed_to(requests_df, at="window_end")
    return matcher.with_latest_visit(requests_df).select(
        "lookup_id", *_LOOKUP_RESULT_COLUMNS
    )


def lookup_frame_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frames and samples for each lookup request's bed and time range."""
    inputs = Inputs(spark, data_dir)
    totals_df = lookups.RecordingIndex(inputs.frames).with_totals(
        inputs.table(BED_LOOKUPS)
    )
    return totals_df.select(
        "lookup_id", "frames", "sample_count", "first_observed_at", "last_observed_at"
    )


def bed_intervals_upsert(
    spark: SparkSession, data_dir: str, increments: int = 3
) -> DataFrame:
    """Build the bed-to-visit interval table by upserting hospital rows in recorded order."""
    intervals = BedIntervals(spark, scratch_folder(spark, "intervals"))
    for increment in split_into_increments(
        HospitalTables.read(spark, data_dir), increments
    ):
        intervals.merge(increment)
    return intervals.read()
