SELECT message_id, CASE WHEN live.file_name IS NULL THEN 'added' ELSE 'moved' END AS action,
       live.hospital_visit_id AS old_visit_id, m.hospital_visit_id AS new_visit_id,
       live.file_name AS old_file_name, m.file_name AS new_file_name
FROM matched_frames AS m LEFT JOIN live_winners AS live USING (message_id)
WHERE old_visit_id IS NULL OR old_visit_id != new_visit_id
