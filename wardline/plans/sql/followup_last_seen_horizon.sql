-- Whole days to a death within a year, else to the last contact or one year.
-- uses: cohort_demographics
WITH limits AS (
    SELECT *, hosp_admission_datetime + INTERVAL 365 DAY AS horizon,
        coalesce(death_date::TIMESTAMP BETWEEN hosp_admission_datetime AND horizon, false) AS died,
        if(died, death_date::TIMESTAMP, least(last_seen_date::TIMESTAMP, horizon)) AS ends
    FROM cohort_demographics
)
SELECT patient_id, date_sub('day', hosp_admission_datetime, ends)::INT AS time_days, died::INT AS event FROM limits
