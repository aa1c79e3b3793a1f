SELECT location_id, visit.*,
       admitted_at AT TIME ZONE 'UTC' AS admitted_at,
       discharged_at AT TIME ZONE 'UTC' AS discharged_at
FROM location_visit JOIN patient_visits AS visit USING (hospital_visit_id)
