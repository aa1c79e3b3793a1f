SELECT hospital_visit_id, date_trunc('minute', observed_at) AS minute_start, csn,
       count(DISTINCT location_string) AS beds, count(*) AS frames,
       min(location_string) AS first_bed, max(location_string) AS last_bed
FROM matched_frames
GROUP BY ALL
HAVING beds > 1
