-- Cumulative incidence of readmission and of death in the year after the index discharge.
-- uses: collapse_stays, cohort_demographics
WITH followed AS (
    SELECT first.icu_stay_flag, death_date - first.hosp_discharge_datetime::DATE AS to_death,
        (SELECT min(later.hosp_admission_datetime::DATE) FROM collapse_stays AS later
            WHERE later.patient_id = first.patient_id AND later.hosp_admission_datetime::DATE > first.hosp_discharge_datetime::DATE
        ) - first.hosp_discharge_datetime::DATE AS to_readmission
    FROM index_hospitalization AS first JOIN cohort_demographics USING (patient_id)
    WHERE first.hosp_admission_datetime <= first.hosp_discharge_datetime AND (to_death <= 0) IS NOT TRUE
), days AS (
    SELECT icu_stay_flag, time_days,
        sum(count(*)) OVER (PARTITION BY icu_stay_flag ORDER BY time_days DESC)::BIGINT AS at_risk,
        count(*) FILTER (time_days < 365 AND time_days = to_readmission) AS readmissions,
        count(*) FILTER (time_days < 365 AND time_days IS DISTINCT FROM to_readmission) AS deaths,
        count(*) FILTER (time_days = 365) AS censored
    FROM (SELECT *, least(to_readmission, to_death, 365)::INT AS time_days FROM followed)
    GROUP BY icu_stay_flag, time_days
), curves AS (
    SELECT *, product(1 - (readmissions + deaths) / at_risk) OVER (PARTITION BY icu_stay_flag ORDER BY time_days) AS event_free
    FROM days
)
SELECT * EXCLUDE before,
    sum(before * readmissions / at_risk) OVER so_far AS readmission_incidence,
    sum(before * deaths / at_risk) OVER so_far AS death_incidence
FROM (SELECT *, lag(event_free, 1, 1) OVER (PARTITION BY icu_stay_flag ORDER BY time_days) AS before FROM curves)
WINDOW so_far AS (PARTITION BY icu_stay_flag ORDER BY time_days)
