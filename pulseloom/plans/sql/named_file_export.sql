WITH files AS (
    SELECT file_name, count(*) AS line_count,
           string_agg(line || e'\r\n', '' ORDER BY line_no) AS content
    FROM stream_enrich
    GROUP BY ALL
)
SELECT file_name, line_count, strlen(content) AS byte_count, sha256(content) AS content_sha256
FROM files
