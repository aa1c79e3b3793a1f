SELECT file_name, line_no, export_day,
       coalesce(csn, '') AS csn, coalesce(mrn, '') AS mrn, coalesce(unit, '') AS unit,
       rate_text AS sampling_rate, time_text AS observation_time, samples_text AS samples
FROM matched_frames JOIN payload_text USING (message_id)
