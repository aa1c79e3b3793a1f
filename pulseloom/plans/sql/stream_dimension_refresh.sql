SELECT message_id,
       CASE WHEN status = 'ok' AND live.file_name IS NULL THEN 'no_visit' ELSE status END AS status,
       live.hospital_visit_id, live.mrn, live.csn, live.file_name
FROM routed_frames LEFT JOIN live_winners AS live USING (message_id)
