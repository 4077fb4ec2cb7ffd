-- Distinct history codes per cohort patient, with age.
-- uses: history_with_diagnoses, cohort_demographics
SELECT DISTINCT patient_id, concept_code, age_at_admission
FROM history_with_diagnoses JOIN cohort_demographics USING (patient_id)
WHERE concept_code IS NOT NULL
