-- Each patient's earliest inclusion.
-- uses: inclusion_hosps
SELECT * REPLACE (inclusion_flag::INT AS inclusion_flag)
FROM inclusion_hosps
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY hosp_admission_datetime NULLS FIRST, hosp_id, centre) = 1
