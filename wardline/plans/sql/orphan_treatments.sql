-- Drug mentions of unknown patients.
SELECT * FROM traitement ANTI JOIN patient USING (patient_id)
