WITH found AS (
    SELECT DISTINCT ON (message_id) message_id, known_at, hospital_visit_id, csn
    FROM frame_candidates
    WHERE known_at <= received_at + INTERVAL 24 HOURS
    ORDER BY known_at, valid_from DESC, hospital_visit_id DESC
)
SELECT message_id, CASE WHEN known_at IS NULL THEN 'expired' ELSE 'matched' END AS outcome,
       coalesce(known_at, received_at + INTERVAL 24 HOURS) AS decided_at, hospital_visit_id, csn
FROM valid_frames LEFT JOIN found USING (message_id)
WHERE decided_at > received_at
