SELECT key AS key_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS messages, count(DISTINCT gateway) AS gateways,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM members JOIN messages USING (message_id)
GROUP BY ALL
