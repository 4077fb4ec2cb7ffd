-- Gender, age and vital status of the cohort.
-- uses: index_hospitalization
SELECT patient_id, hosp_admission_datetime, gender, birth_date,
    coalesce(external_death_date, internal_death_date) AS death_date,
    last_seen_date,
    floor(date_sub('day', birth_date::TIMESTAMP, hosp_admission_datetime) / 365.25::DOUBLE)::INT AS age_at_admission,
    (death_date IS NOT NULL)::INT AS death_flag
FROM index_hospitalization LEFT JOIN patient USING (patient_id)
