-- The patient table with usable one-year follow-up.
-- uses: patient_table, patient_comorbidities, followup_fixed_horizon
SELECT patient_table.*, cv_history, time_days, event
FROM patient_table JOIN patient_comorbidities USING (patient_id) JOIN followup_fixed_horizon USING (patient_id)
WHERE time_days >= 0
