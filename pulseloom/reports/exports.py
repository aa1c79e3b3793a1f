"""Export reports. ``export_frames`` are matched frames with ``export_day`` and ``file_name``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hll_sketch_estimate, substring, when

from pulseloom.functions.instants import to_local_date, from_epoch_seconds
from pulseloom.functions.numbers import is_finite
from pulseloom.linking.history import patient_visits
from pulseloom.operators.columns import summarize
from pulseloom.operators.export_lines import parse_export_lines
from pulseloom.operators.joins import join_null_safe, salted_join
from pulseloom.operators.ordered import OrderedGroups, max_before, lag_value
from pulseloom.sources.hospital import HospitalTables
from pulseloom.storage import materialize

# 2**14 registers give a standard error of 0.8% in 8 kB per sketch.
_SKETCH_BITS = 14


def build_manifest(export_frames: DataFrame) -> DataFrame:
    """Return one row per file. ``moved_frames`` counts frames whose UTC day is not the file's."""
    return summarize(
        export_frames.withColumn("utc_day", to_local_date("observed_at")),
        ["file_name", "export_day"],
        frames="count(*)",
        sample_count="sum(sample_count)",
        moved_frames="count_if(utc_day != export_day)",
        first_observed_at="min(observed_at)",
        last_observed_at="max(observed_at)",
    )


def file_lateness(lines: DataFrame) -> DataFrame:
    """Count late (received after the export day) and out-of-order frames per stored export file."""
    arrivals = lines.select(
        "file_name", "export_day", "message_id", "observed_at", "received_at"
    )
    ordered = OrderedGroups.of(arrivals, ["file_name"], ["message_id"], stored=True)
    with_running_max = ordered.scan(newest_so_far=max_before("observed_at")).rows
    return summarize(
        with_running_max.withColumn("received_day", to_local_date("received_at")),
        ["file_name", "export_day"],
        frames="count(*)",
        late_frames="count_if(received_day > export_day)",
        out_of_order="count_if(observed_at < newest_so_far)",
        last_received_at="max(received_at)",
    )


def find_mixed_files(export_frames: DataFrame) -> DataFrame:
    """Return the files that do not contain a single consistent signal.

    These files mix visits, beds, labels or rates, or have ``clashing_times``: timestamps with
    multiple distinct message bodies, which indicate two channels sharing a source and unit.
    """
    signal_columns = [
        "hospital_visit_id",
        "location_string",
        "source_system",
        "unit",
        "rate",
    ]
    rate = when(is_finite(col("sampling_rate")), col("sampling_rate"))
    frames = materialize(
        export_frames.withColumn("rate", rate).select(
            "file_name", "observed_at", "body_digest", *signal_columns
        )
    )
    distinct_counts = summarize(
        summarize(frames, ["file_name", *signal_columns], frames="count(*)"),
        ["file_name"],
        frames="sum(frames)",
        visits="count(DISTINCT hospital_visit_id)",
        beds="count(DISTINCT location_string)",
        label_pairs="count(DISTINCT struct(source_system, unit))",
        rates="count(DISTINCT rate)",
    )
    per_timestamp = summarize(
        frames, ["file_name", "observed_at"], bodies="count(DISTINCT body_digest)"
    )
    conflict_counts = summarize(
        per_timestamp, ["file_name"], clashing_times="count_if(bodies > 1)"
    )
    return distinct_counts.join(conflict_counts, "file_name").where(
        "greatest(visits, beds, label_pairs, rates) > 1 OR clashing_times > 0"
    )


def reconcile_messages(routed_messages: DataFrame) -> DataFrame:
    """Count all messages by their match ``status``, per day received and gateway.

    ``redelivered`` counts duplicates of a previously received body, across all statuses.
    """
    keys = ["received_day", "gateway"]
    with_received_day = routed_messages.withColumn(
        "received_day", to_local_date("received_at")
    )
    messages = materialize(
        with_received_day.select(*keys, "message_id", "status", "body_digest")
    )
    status_counts = summarize(
        messages,
        keys,
        messages="count(*)",
        exported="count_if(status = 'ok')",
        invalid="count_if(status NOT IN ('ok', 'unknown_location', 'no_visit'))",
        unknown_location="count_if(status = 'unknown_location')",
        no_visit="count_if(status = 'no_visit')",
        bodies="count(body_digest)",
    )
    # Count each body's first arrival to avoid joining back to arbitrarily many duplicates.
    first_arrivals = summarize(
        messages.where("body_digest IS NOT NULL"),
        ["body_digest"],
        first="min_by(struct(received_day, gateway), message_id)",
    )
    first_arrival_counts = summarize(
        first_arrivals.select("first.*"), keys, originals="count(*)"
    )
    return (
        join_null_safe(status_counts, first_arrival_counts, keys, "left")
        .selectExpr("*", "bodies - nvl(originals, 0) AS redelivered")
        .drop("bodies", "originals")
    )


def encounter_catalog(export_frames: DataFrame) -> DataFrame:
    """Summarize each visit's recordings so that cohorts can be selected without opening files."""
    visit_keys = ["hospital_visit_id", "csn", "mrn"]
    recordings = summarize(
        export_frames,
        [
            *visit_keys,
            "location_string",
            "source_system",
            "unit",
            "file_name",
            "export_day",
        ],
        frames="count(*)",
        sample_count="sum(sample_count)",
        first_at="min(observed_at)",
        last_at="max(observed_at)",
    )
    return summarize(
        recordings,
        visit_keys,
        frames="sum(frames)",
        sample_count="sum(sample_count)",
        beds="count(DISTINCT location_string)",
        signals="count(DISTINCT struct(source_system, unit))",
        file_count="count(DISTINCT file_name)",
        day_count="count(DISTINCT export_day)",
        first_observed_at="min(first_at)",
        last_observed_at="max(last_at)",
    )


def daily_distinct_counts(export_frames: DataFrame) -> DataFrame:
    """Estimate distinct patients, visits, beds and message bodies per day and overall.

    Frames are aggregated into one HyperLogLog sketch per day and metric. The overall row has a
    null day and is the union of those sketches, so a value seen on several days counts once.
    """
    metrics = {
        "patients": "mrn_id",
        "visits": "hospital_visit_id",
        "beds": "xxhash64(location_string)",
        "distinct_frames": "body_digest",
    }
    sketch_aggs = {
        name: f"hll_sketch_agg({sql}, {_SKETCH_BITS})" for name, sql in metrics.items()
    }
    daily_sketches = materialize(
        summarize(export_frames, ["export_day"], frames="count(*)", **sketch_aggs)
    )
    daily_counts = daily_sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in metrics}
    )
    union_aggs = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in metrics
    }
    overall_counts = summarize(
        daily_sketches, [], frames="nvl(sum(frames), 0)", **union_aggs
    )
    return daily_counts.unionByName(overall_counts, allowMissingColumns=True)


def audit_prior_exports(lines: DataFrame, hospital: HospitalTables) -> DataFrame:
    """Count invalid lines, and anomalies among the valid lines, per previously exported file.

    A valid line is anomalous if it duplicates an earlier line, goes back in time, falls outside the
    UTC day in the file name, or has an encounter and patient pair missing from the hospital tables.
    """
    observed_day = to_local_date(from_epoch_seconds(col("observation_time")))
    parsed = (
        parse_export_lines(lines)
        .withColumn(
            "is_misdated", observed_day.cast("string") != substring("file_name", 1, 10)
        )
        .selectExpr(
            "file_name",
            "line_id",
            "status",
            "observation_time",
            "is_misdated",
            "nvl(csn, '') AS csn",
            "nvl(mrn, '') AS mrn",
            "unhex(sha2(line, 256)) AS digest",
        )
    )
    known_visits = patient_visits(hospital).selectExpr(
        "nvl(csn, '') AS csn", "nvl(mrn, '') AS mrn", "true AS is_known"
    )
    # Also partition by status so that each valid line is compared with the previous valid line.
    ordered = OrderedGroups.of(parsed, ["file_name", "status"], ["line_id"])
    with_previous_time = ordered.scan(previous_time=lag_value("observation_time")).rows
    return summarize(
        salted_join(
            with_previous_time, known_visits.distinct(), ["csn", "mrn"], "left"
        ),
        ["file_name"],
        line_count="count(*)",
        bad_lines="count_if(status != 'ok')",
        repeated_lines="count_if(status = 'ok') - count(DISTINCT IF(status = 'ok', digest, NULL))",
        backward_steps="count_if(observation_time < previous_time)",
        wrong_day="count_if(is_misdated)",
        unknown_patient="count_if(status = 'ok' AND is_known IS NULL)",
    )
