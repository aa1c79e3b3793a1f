-- Each frame with every visit that lay in its bed at the time.
SELECT message_id, hospital_visit_id, mrn, csn, max(admitted_at) AS admitted_at
FROM valid_frames JOIN bed_history USING (location_string)
WHERE admitted_at <= observed_at AND (discharged_at IS NULL OR observed_at < discharged_at)
GROUP BY ALL
