-- Intensive-care patients with a cardiovascular history.
-- uses: patient_table, patient_comorbidities, patients_by_disease
SELECT patient_table.*, cv_history,
    (patient_id IN (SELECT patient_id FROM patients_by_disease WHERE has = 1))::INT AS any_comorbidity
FROM patient_table JOIN patient_comorbidities USING (patient_id)
WHERE icu_stay_flag = 1 AND cv_history = 1
