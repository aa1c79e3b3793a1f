"""Queries that match frames to patients and audit those matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseloom.linking.matching import IS_UNMATCHED, IS_VALID
from pulseloom.linking.occupancy import BedOccupancy
from pulseloom.plans.inputs import Inputs
from pulseloom.reports import attribution, bed_names, hospital, identity
from pulseloom.sources.schemas import BED_LOCATION
from pulseloom.storage import materialize

_FRAME_COLUMNS = ("message_id", "location_string", "observed_at")


def frame_match_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each valid frame to its bed's latest visit, with nulls if there is none."""
    visit_cols = ("hospital_visit_id", "valid_from", "mrn", "nhs_number", "csn")
    valid_df = Inputs(spark, data_dir).routed.where(IS_VALID)
    return valid_df.select(*_FRAME_COLUMNS, "window_start", "window_end", *visit_cols)


def frames_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched valid frames with the reason and the previous and next visit start times."""
    unmatched_df = Inputs(spark, data_dir).routed.where(IS_UNMATCHED)
    return unmatched_df.selectExpr(
        *_FRAME_COLUMNS, "status AS reason", "previous_valid_from", "next_valid_from"
    )


def frame_match_by_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid frame with its bed's recorded occupant at observation time, or nulls."""
    inputs = Inputs(spark, data_dir)
    frames_df = materialize(inputs.frames.select(*_FRAME_COLUMNS))
    return BedOccupancy(inputs.hospital.at_beds(frames_df)).with_latest_arrival(
        frames_df
    )


def attribution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frames per export file that agree or conflict with bed occupancy records."""
    inputs = Inputs(spark, data_dir)
    return attribution.attribution_audit(inputs.filed, inputs.hospital)


def ambiguous_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matches that were decided by a tie-break between visits."""
    inputs = Inputs(spark, data_dir)
    return attribution.ambiguous_matches(inputs.filed, inputs.hospital)


def lookback_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare match results across shorter and longer lookback windows."""
    inputs = Inputs(spark, data_dir)
    return attribution.lookback_sensitivity(inputs.frames, inputs.hospital)


def encounter_bed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in which an encounter received signals from multiple beds."""
    return attribution.encounter_bed_conflicts(Inputs(spark, data_dir).filed)


def bed_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the times at which a bed's frames switch from one encounter to another."""
    return attribution.bed_handovers(Inputs(spark, data_dir).filed)


def unknown_location_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known bed name for each unknown name used by frames."""
    inputs = Inputs(spark, data_dir)
    return bed_names.suggest_bed_names(inputs.frames, inputs.table(BED_LOCATION))


def stay_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signal coverage of each stay in a monitored bed."""
    inputs = Inputs(spark, data_dir)
    return hospital.stay_coverage(inputs.messages, inputs.hospital)


def patient_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each patient record to a person and report that person's frames."""
    inputs = Inputs(spark, data_dir)
    return identity.patient_identity_groups(inputs.filed, inputs.hospital.patients)


def mixed_encounter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of encounters whose signals may be misattributed to one another."""
    inputs = Inputs(spark, data_dir)
    return identity.mixed_encounter_groups(inputs.filed, inputs.hospital)
