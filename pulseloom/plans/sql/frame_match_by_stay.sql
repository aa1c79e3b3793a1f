SELECT DISTINCT ON (message_id) message_id, location_string, observed_at,
       count(hospital_visit_id) OVER (PARTITION BY message_id) AS occupants,
       hospital_visit_id, mrn, csn
FROM valid_frames LEFT JOIN occupancies USING (message_id)
ORDER BY admitted_at DESC, hospital_visit_id DESC
