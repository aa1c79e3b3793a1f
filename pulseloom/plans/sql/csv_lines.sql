SELECT message_id,
       array_to_string([
           CASE WHEN regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
                ELSE coalesce(field, '') END
           FOR field IN [csn, mrn, unit, rate_text, time_text, samples_text]
       ], ',') AS line
FROM matched_frames JOIN payload_text USING (message_id)
