SELECT location_string, hospital_visit_id, valid_from AT TIME ZONE 'UTC' AS valid_from,
       encounter AS csn, mrn_id, mrn, nhs_number,
       admitted_at AT TIME ZONE 'UTC' AS admitted_at,
       discharged_at AT TIME ZONE 'UTC' AS discharged_at,
       greatest(stay.stored_from, visit.stored_from) AT TIME ZONE 'UTC' AS visible_from
FROM location_visit AS stay
JOIN bed_location USING (location_id)
JOIN hospital_visit AS visit USING (hospital_visit_id)
JOIN patient_mrn USING (mrn_id)
