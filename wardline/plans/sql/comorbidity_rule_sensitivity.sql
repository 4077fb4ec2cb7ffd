-- Cohort patients per disease under four matching rules.
-- uses: history_with_diagnoses, index_hospitalization, disease_matches
WITH codes AS (
    SELECT patient_id, concept_code, history.hosp_admission_datetime < cohort.hosp_admission_datetime AS earlier
    FROM history_with_diagnoses AS history JOIN index_hospitalization AS cohort USING (patient_id)
)
SELECT disease,
    count(DISTINCT patient_id) FILTER (exact) AS exact_all,
    count(DISTINCT patient_id) FILTER (exact AND earlier) AS exact_before,
    count(DISTINCT patient_id) AS prefix_all,
    count(DISTINCT patient_id) FILTER (earlier) AS prefix_before
FROM disease_matches LEFT JOIN codes USING (concept_code)
GROUP BY disease
