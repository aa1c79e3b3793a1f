SELECT j.message_id, j.received_at, j.gateway, j.body, coalesce(r.status, j.status) AS status
FROM judged AS j LEFT JOIN routed_frames AS r USING (message_id)
