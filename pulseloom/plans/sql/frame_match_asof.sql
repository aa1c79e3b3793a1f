SELECT message_id, location_string, observed_at, window_start, window_end,
       hospital_visit_id, valid_from, mrn, nhs_number, csn
FROM routed_frames
