-- The file that a frame goes to if a given candidate wins it.
SELECT DISTINCT message_id, hospital_visit_id, observed_at::DATE AS export_day,
       concat_ws(
           '.', export_day, coalesce(csn, 'None'), coalesce(source_system, 'None'),
           coalesce(unit, 'None'), 'csv'
       ).replace('/', '%2F').replace(chr(0), '%00') AS file_name
FROM valid_frames JOIN frame_candidates USING (message_id)
