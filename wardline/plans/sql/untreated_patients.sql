-- Patients without a drug mention.
SELECT patient_id FROM patient ANTI JOIN traitement USING (patient_id)
