-- The top-level members of each body. Of a repeated key the last counts.
SELECT message_id, e.key, arg_max(e.type, e.id) AS kind, arg_max_null(e.value, e.id) AS value
FROM messages, json_each(CASE WHEN is_object THEN body END) AS e
GROUP BY ALL
