-- Patients recorded as dead on or before their day of admission.
-- uses: followup_fixed_horizon, cohort_demographics
SELECT patient_id, hosp_admission_datetime, death_date, time_days, if(time_days < 0, 'negative', 'zero') AS reason
FROM followup_fixed_horizon JOIN cohort_demographics USING (patient_id)
WHERE time_days <= 0
