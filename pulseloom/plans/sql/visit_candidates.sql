SELECT lookup_id,
       row_number() OVER (
           PARTITION BY lookup_id ORDER BY valid_from DESC, hospital_visit_id DESC
       ) AS candidate_no,
       hospital_visit_id, valid_from, mrn, nhs_number, csn
FROM requests JOIN bed_history USING (location_string)
WHERE valid_from BETWEEN window_start AND window_end
