-- Whole days to death or the last contact.
-- uses: cohort_demographics
SELECT patient_id,
    date_sub('day', hosp_admission_datetime, coalesce(death_date, last_seen_date)::TIMESTAMP)::INT AS time_days,
    death_flag AS event
FROM cohort_demographics
