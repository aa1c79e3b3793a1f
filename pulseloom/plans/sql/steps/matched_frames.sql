SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY message_id) AS line_no
FROM routed_frames JOIN destinations USING (message_id, hospital_visit_id)
