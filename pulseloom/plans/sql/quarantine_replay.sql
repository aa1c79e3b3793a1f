SELECT message_id, CASE o.status WHEN 'ok' THEN 'no_visit' ELSE o.status END AS first_status,
       o.status AS final_status, hospital_visit_id, file_name
FROM outcomes AS o LEFT JOIN matched_frames USING (message_id)
WHERE message_id NOT IN (SELECT message_id FROM live_winners)
