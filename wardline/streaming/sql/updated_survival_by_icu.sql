-- Long-term curves by intensive care, from each patient's latest version.
-- uses: index_hospitalization, patient_upsert
WITH outcomes AS (
    SELECT icu_stay_flag, coalesce(external_death_date, internal_death_date) AS death_date,
        date_sub('day', hosp_admission_datetime, coalesce(death_date, last_seen_date)::TIMESTAMP)::INT AS time_days
    FROM index_hospitalization JOIN patient_upsert USING (patient_id)
),
days AS (
    SELECT icu_stay_flag, time_days,
        (sum(count(*)) OVER (PARTITION BY icu_stay_flag ORDER BY time_days DESC))::BIGINT AS at_risk,
        count(death_date) AS events, count(*) - count(death_date) AS censored
    FROM outcomes
    WHERE time_days >= 0
    GROUP BY icu_stay_flag, time_days
)
SELECT *, product(1 - events / at_risk) OVER (PARTITION BY icu_stay_flag ORDER BY time_days) AS survival FROM days
