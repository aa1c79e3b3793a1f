SELECT hospital_visit_id, csn, mrn, count(*) AS frames, sum(sample_count)::BIGINT AS sample_count,
       count(DISTINCT location_string) AS beds, count(DISTINCT [source_system, unit]) AS signals,
       count(DISTINCT file_name) AS file_count, count(DISTINCT export_day) AS day_count,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM matched_frames
GROUP BY ALL
