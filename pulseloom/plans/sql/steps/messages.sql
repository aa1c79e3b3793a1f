SELECT message_id, received_at AT TIME ZONE 'UTC' AS received_at, gateway, body,
       coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_object
FROM frame_messages
