-- Distinct intensive-care patients per centre and date.
-- uses: flag_icu_units
SELECT centre, census_date, count(DISTINCT patient_id) AS patients,
    count(DISTINCT patient_id) FILTER (inclusion_flag = 1) AS inclusion_patients
FROM (
    SELECT *,
        unnest(generate_series(unit_admission_datetime::DATE, unit_discharge_datetime::DATE, INTERVAL 1 DAY))::DATE AS census_date
    FROM stay SEMI JOIN (FROM flag_icu_units WHERE icu_unit_flag = 1) USING (centre, unit_code)
    WHERE unit_admission_datetime <= unit_discharge_datetime
)
GROUP BY ALL
