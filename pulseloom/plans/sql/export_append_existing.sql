WITH lines AS (
    SELECT file_name, false AS is_new, line_id AS place, line FROM prior_exports
    UNION ALL
    SELECT file_name, true, line_no, line FROM stream_enrich
), files AS (
    SELECT file_name, count(*) FILTER (NOT is_new) AS old_lines,
           count(*) FILTER (is_new) AS new_lines,
           string_agg(line || e'\r\n', '' ORDER BY is_new, place) AS content
    FROM lines
    GROUP BY ALL
)
SELECT * EXCLUDE (content), strlen(content) AS byte_count, sha256(content) AS content_sha256
FROM files
