SELECT lookup_id, hospital_visit_id, valid_from, mrn, nhs_number, csn
FROM requests LEFT JOIN (SELECT * FROM visit_candidates WHERE candidate_no = 1) USING (lookup_id)
