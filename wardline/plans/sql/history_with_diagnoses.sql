-- The cohort's history with its codes.
-- uses: history_of_included, extract_diagnoses
SELECT * FROM history_of_included LEFT JOIN extract_diagnoses USING (patient_id, hosp_id, centre)
