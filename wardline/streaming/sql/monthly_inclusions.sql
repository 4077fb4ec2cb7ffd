-- Cohort patients per centre and month of admission.
-- uses: index_hospitalization
SELECT centre, date_trunc('month', hosp_admission_datetime)::DATE AS month_start, count(*) AS patients,
    count(*) FILTER (icu_stay_flag = 1) AS icu_patients, 100 * icu_patients / patients AS icu_pct
FROM index_hospitalization
WHERE hosp_admission_datetime IS NOT NULL
GROUP BY centre, month_start
