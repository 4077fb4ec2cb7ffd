-- The patient table, with each patient's latest version in the place of their first.
-- uses: patient_table, patient_upsert
SELECT patient_table.* REPLACE (
    latest.gender AS gender,
    latest.birth_date AS birth_date,
    coalesce(external_death_date, internal_death_date) AS death_date,
    floor(date_sub('day', latest.birth_date::TIMESTAMP, hosp_admission_datetime) / 365.25::DOUBLE)::INT AS age_at_admission,
    (coalesce(external_death_date, internal_death_date) IS NOT NULL)::INT AS death_flag
)
FROM patient_table LEFT JOIN patient_upsert AS latest USING (patient_id)
