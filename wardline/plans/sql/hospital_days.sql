-- Each patient's observed days in and out of hospital.
-- uses: collapse_stays, index_hospitalization, followup_fixed_horizon
WITH observed AS (
    SELECT patient_id, icu_stay_flag, time_days, hosp_admission_datetime::DATE AS first_day
    FROM index_hospitalization JOIN followup_fixed_horizon USING (patient_id)
    WHERE time_days >= 0
), covered AS (
    SELECT DISTINCT patient_id, day
    FROM (SELECT patient_id, first_day + unnest(range(time_days))::INT AS day FROM observed)
    JOIN collapse_stays USING (patient_id)
    WHERE day BETWEEN hosp_admission_datetime::DATE AND greatest(hosp_admission_datetime, hosp_discharge_datetime)::DATE
)
SELECT patient_id, icu_stay_flag, time_days, count(day)::INT AS days_in, time_days - days_in AS days_out
FROM observed LEFT JOIN covered USING (patient_id)
GROUP BY patient_id, icu_stay_flag, time_days
