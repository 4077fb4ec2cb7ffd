-- Calendar days to death, censored at 365.
-- uses: cohort_demographics
SELECT patient_id,
    CASE WHEN days < 365 THEN days WHEN hosp_admission_datetime IS NOT NULL THEN 365 END::INT AS time_days,
    coalesce(days < 365, false)::INT AS event
FROM (SELECT *, death_date - hosp_admission_datetime::DATE AS days FROM cohort_demographics)
