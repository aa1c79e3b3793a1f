WITH compared AS (
    SELECT *, max(observed_at) OVER (PARTITION BY file_name ORDER BY message_id) AS newest_so_far
    FROM matched_frames
)
SELECT file_name, export_day, count(*) AS frames,
       count(*) FILTER (received_at::DATE > export_day) AS late_frames,
       count(*) FILTER (observed_at < newest_so_far) AS out_of_order,
       max(received_at) AS last_received_at
FROM compared
GROUP BY ALL
