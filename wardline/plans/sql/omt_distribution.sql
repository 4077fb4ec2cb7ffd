-- Therapy scores among patients with a comorbidity.
-- uses: patient_table, patient_comorbidities, patients_by_disease
WITH members AS (
    SELECT 'cardiovascular' AS population, patient_id FROM patient_comorbidities WHERE cv_history = 1
    UNION SELECT 'any', patient_id FROM patients_by_disease
),
counts AS (
    SELECT population, omt_score::INT AS omt_score, count(patient_id) AS patients,
        (sum(patients) OVER (PARTITION BY population))::BIGINT AS population_size
    FROM (SELECT population, unnest(range(5)) AS omt_score FROM (VALUES ('cardiovascular'), ('any')) AS t (population))
    LEFT JOIN (members JOIN patient_table USING (patient_id)) USING (population, omt_score)
    GROUP BY population, omt_score
)
SELECT population, omt_score, patients, coalesce(100 * patients / nullif(population_size, 0), 0) AS pct,
    population_size, cohort_size, coalesce(100 * population_size / nullif(cohort_size, 0), 0) AS population_pct
FROM counts, (SELECT count(*) AS cohort_size FROM patient_table)
