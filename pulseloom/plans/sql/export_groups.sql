SELECT file_name, export_day, count(*) AS frames, sum(sample_count)::BIGINT AS sample_count,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM matched_frames
GROUP BY ALL
