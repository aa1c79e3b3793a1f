SELECT message_id, file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY message_id) AS line_no, line
FROM matched_frames JOIN csv_lines USING (message_id)
WHERE message_id IN (SELECT min(message_id) FROM messages GROUP BY body)
