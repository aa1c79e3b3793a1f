"""Data quality checks for the hospital tables, and monitoring coverage of bed stays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, greatest, least

from pulseloom.functions.instants import (
    MICROS_PER_MINUTE,
    floor_timestamp,
    micros_between,
    shift_timestamp,
)
from pulseloom.linking.history import bed_history
from pulseloom.linking.lookups import RecordingIndex
from pulseloom.operators.columns import summarize
from pulseloom.operators.frames import parse_valid_frames
from pulseloom.sources.hospital import HospitalTables
from pulseloom.sources.messages import feed_time_range


def check_integrity(hospital: HospitalTables) -> DataFrame:
    """Count violations that silently drop visits from matching or make file names ambiguous."""
    patients, visits, stays, locations = hospital
    checks = {
        "visit_without_patient": _flag_orphans(visits, patients, "mrn_id"),
        "visit_without_start": _flag_violations(visits, "valid_from IS NULL"),
        "visit_without_csn": _flag_blanks(visits, "encounter"),
        "visit_shared_csn": _flag_duplicates(visits, "encounter"),
        "visit_without_stay": _flag_orphans(visits, stays, "hospital_visit_id"),
        "stay_without_visit": _flag_orphans(stays, visits, "hospital_visit_id"),
        "stay_without_location": _flag_orphans(stays, locations, "location_id"),
        "location_without_name": _flag_blanks(locations, "location_string"),
        "location_shared_name": _flag_duplicates(locations, "location_string"),
        "patient_without_mrn": _flag_blanks(patients, "mrn"),
    }
    totals = (
        results.selectExpr(
            f"'{name}' AS check_name",
            "nvl(sum(n), 0) AS rows_checked",
            "nvl(sum(IF(fails, n, 0)), 0) AS rows_failed",
        )
        for name, results in checks.items()
    )
    return reduce(DataFrame.union, totals)


def _flag_violations(df: DataFrame, condition: str) -> DataFrame:
    return df.selectExpr("1L AS n", f"{condition} AS fails")


def _flag_blanks(df: DataFrame, column: str) -> DataFrame:
    return _flag_violations(df, f"nvl({column}, '') = ''")


def _flag_duplicates(df: DataFrame, column: str) -> DataFrame:
    counts = summarize(df, [column], n="count(*)")
    return counts.selectExpr("n", f"{column} != '' AND n > 1 AS fails")


def _flag_orphans(df: DataFrame, reference_df: DataFrame, join_key: str) -> DataFrame:
    reference_keys = reference_df.selectExpr(join_key, "true AS is_present").distinct()
    counts = summarize(df, [join_key], n="count(*)")
    return counts.join(reference_keys, join_key, "left").selectExpr(
        "n", "is_present IS NULL AS fails"
    )


def stay_coverage(messages: DataFrame, hospital: HospitalTables) -> DataFrame:
    """Count the minutes with any signal for each stay in a monitored bed.

    Each stay is clipped to the time range of the feed. Stays with no frames are included, since
    those are the ones that need investigating.
    """
    stay_keys = ["hospital_visit_id", "location_string", "admitted_at", "discharged_at"]
    feed_start, feed_end = feed_time_range(messages)
    recordings = RecordingIndex(parse_valid_frames(messages))
    stay_windows = (
        bed_history(hospital.at_beds(recordings.beds()))
        .where("admitted_at IS NOT NULL")
        .select(
            *stay_keys,
            greatest("admitted_at", feed_start).alias("window_start"),
            shift_timestamp(least("discharged_at", feed_end), -1).alias("window_end"),
        )
        .where("window_start <= window_end")
        .distinct()
    )
    elapsed_micros = micros_between(
        floor_timestamp("window_start", MICROS_PER_MINUTE), "window_end"
    )
    return recordings.with_totals(stay_windows).select(
        *stay_keys,
        (floor(elapsed_micros / MICROS_PER_MINUTE) + 1).alias("period_minutes"),
        "frames",
        "recorded_minutes",
    )
