SELECT message_id, received_at, hospital_visit_id, valid_from, mrn_id, mrn, nhs_number, csn,
       greatest(visible_from, received_at) AS known_at
FROM valid_frames JOIN recorded_history USING (location_string)
WHERE valid_from BETWEEN window_start AND window_end
