-- The hospital frailty risk score per cohort patient.
-- uses: index_hospitalization, score_input
SELECT patient_id, count(weight)::INT AS stems, coalesce(sum(weight), 0)::DOUBLE AS hfrs_score
FROM index_hospitalization
LEFT JOIN (SELECT DISTINCT patient_id, left(concept_code, 3) AS code_stem FROM score_input) USING (patient_id)
LEFT JOIN frailty_map USING (code_stem)
GROUP BY patient_id
