SELECT message_id, location_string, observed_at,
       lag(hospital_visit_id) OVER at_bed AS from_visit_id, hospital_visit_id AS to_visit_id,
       epoch_us(observed_at) - epoch_us(lag(observed_at) OVER at_bed) AS gap_micros
FROM matched_frames
WINDOW at_bed AS (PARTITION BY location_string ORDER BY observed_at, message_id)
QUALIFY from_visit_id != to_visit_id
