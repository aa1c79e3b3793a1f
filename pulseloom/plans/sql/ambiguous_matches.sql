SELECT location_string, valid_from, count(DISTINCT h.hospital_visit_id) AS tied_visits,
       count(DISTINCT h.mrn_id) AS tied_patients, max(h.hospital_visit_id) AS chosen_visit_id,
       count(DISTINCT message_id) AS frames,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM matched_frames JOIN bed_history AS h USING (location_string, valid_from)
GROUP BY ALL
HAVING tied_visits > 1
