-- The first five cohort patients.
-- uses: index_hospitalization
SELECT (row_number() OVER (ORDER BY patient_id))::INT AS row_no, *
FROM index_hospitalization
QUALIFY row_no <= 5
