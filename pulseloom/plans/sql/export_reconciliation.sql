WITH compared AS (
    SELECT *, body IS NOT NULL AND message_id > min(message_id) OVER (PARTITION BY body) AS is_copy
    FROM outcomes
)
SELECT received_at::DATE AS received_day, gateway, count(*) AS messages,
       count(*) FILTER (status = 'ok') AS exported,
       count(*) FILTER (status NOT IN ('ok', 'unknown_location', 'no_visit')) AS invalid,
       count(*) FILTER (status = 'unknown_location') AS unknown_location,
       count(*) FILTER (status = 'no_visit') AS no_visit,
       count(*) FILTER (is_copy) AS redelivered
FROM compared
GROUP BY ALL
