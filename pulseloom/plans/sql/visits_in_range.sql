SELECT *
FROM bed_history
WHERE valid_from >= (SELECT min(received_at) - INTERVAL 364 DAYS FROM messages)
  AND valid_from <= (SELECT max(received_at) FROM messages)
