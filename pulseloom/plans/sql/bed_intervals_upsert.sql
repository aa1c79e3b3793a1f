WITH starts AS (
    SELECT DISTINCT ON (location_string, valid_from) *
    FROM bed_history
    WHERE location_string IS NOT NULL AND valid_from IS NOT NULL
    ORDER BY hospital_visit_id DESC
)
SELECT location_string, valid_from,
       lead(valid_from) OVER (PARTITION BY location_string ORDER BY valid_from) AS next_from,
       hospital_visit_id, mrn, csn
FROM starts
