WITH compared AS (
    SELECT *, count(DISTINCT body) OVER (PARTITION BY file_name, observed_at) > 1 AS clashes
    FROM matched_frames
)
SELECT file_name, count(*) AS frames, count(DISTINCT hospital_visit_id) AS visits,
       count(DISTINCT location_string) AS beds,
       count(DISTINCT [source_system, unit]) AS label_pairs,
       count(DISTINCT sampling_rate) FILTER (isfinite(sampling_rate)) AS rates,
       count(DISTINCT observed_at) FILTER (clashes) AS clashing_times
FROM compared
GROUP BY ALL
HAVING greatest(visits, beds, label_pairs, rates) > 1 OR clashing_times > 0
