WITH checked AS (
    SELECT message_id, file_name, count(o.hospital_visit_id) AS occupants,
           coalesce(bool_or(o.hospital_visit_id = m.hospital_visit_id), false) AS was_there
    FROM matched_frames AS m LEFT JOIN occupancies AS o USING (message_id)
    GROUP BY ALL
)
SELECT file_name, count(*) AS frames,
       count(*) FILTER (was_there AND occupants = 1) AS confirmed,
       count(*) FILTER (was_there AND occupants > 1) AS contested,
       count(*) FILTER (NOT was_there AND occupants > 0) AS other_visit,
       count(*) FILTER (occupants = 0) AS empty_bed
FROM checked
GROUP BY ALL
