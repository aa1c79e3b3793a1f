SELECT hospital_visit_id, valid_from AT TIME ZONE 'UTC' AS valid_from, encounter AS csn,
       mrn_id, mrn, nhs_number
FROM hospital_visit JOIN patient_mrn USING (mrn_id)
