-- The winner of each frame among the candidates that were recorded when it arrived.
SELECT DISTINCT ON (message_id) message_id, hospital_visit_id, mrn, csn, file_name
FROM frame_candidates JOIN destinations USING (message_id, hospital_visit_id)
WHERE known_at = received_at
ORDER BY valid_from DESC, hospital_visit_id DESC
