-- One row per hospitalisation.
-- uses: stays_with_icu
SELECT patient_id, hosp_id, centre,
    min(hosp_admission_datetime) AS hosp_admission_datetime,
    max(hosp_discharge_datetime) AS hosp_discharge_datetime,
    max(inclusion_flag) AS inclusion_flag,
    max(icu_unit_flag) AS icu_stay_flag
FROM stays_with_icu
GROUP BY ALL
