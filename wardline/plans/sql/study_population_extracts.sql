-- The patient table with follow-up, once for each study population that a patient is in.
-- uses: patient_table, patient_comorbidities, followup_fixed_horizon
SELECT population, patient_table.*, cv_history, time_days, event
FROM patient_table JOIN patient_comorbidities USING (patient_id) JOIN followup_fixed_horizon USING (patient_id)
JOIN (VALUES ('all', NULL, NULL), ('icu', 1, NULL), ('non_icu', 0, NULL), ('cv', NULL, 1), ('icu_cv', 1, 1))
    AS populations (population, icu, cv) ON (icu_stay_flag = icu AND cv_history = cv) IS NOT FALSE
