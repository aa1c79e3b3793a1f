WITH winners AS (
    SELECT DISTINCT ON (message_id) * EXCLUDE (received_at, known_at)
    FROM frame_candidates
    ORDER BY valid_from DESC, hospital_visit_id DESC
)
SELECT *,
       CASE WHEN hospital_visit_id IS NOT NULL THEN 'ok'
            WHEN location_string IN (SELECT location_string FROM bed_location) THEN 'no_visit'
            ELSE 'unknown_location' END AS status
FROM valid_frames LEFT JOIN winners USING (message_id)
