SELECT lookup_id, count(message_id) AS frames,
       coalesce(sum(sample_count), 0)::BIGINT AS sample_count,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM requests AS r
LEFT JOIN valid_frames AS f
    ON f.location_string = r.location_string AND observed_at BETWEEN r.window_start AND r.window_end
GROUP BY ALL
