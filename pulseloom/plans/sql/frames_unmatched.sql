SELECT message_id, location_string, observed_at, status AS reason,
       max(h.valid_from) FILTER (h.valid_from < window_start) AS previous_valid_from,
       min(h.valid_from) FILTER (h.valid_from > window_end) AS next_valid_from
FROM routed_frames LEFT JOIN bed_history AS h USING (location_string)
WHERE status != 'ok'
GROUP BY ALL
