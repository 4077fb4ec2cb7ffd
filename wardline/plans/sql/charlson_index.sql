-- The Charlson index per cohort patient.
-- uses: index_hospitalization, score_input
WITH matched AS (
    SELECT patient_id, charlson_map.* FROM score_input JOIN charlson_map ON starts_with(concept_code, code_prefix)
),
counting AS (
    SELECT patient_id, category, max(weight) AS weight, max(alt_weight) AS alt_weight
    FROM matched
    ANTI JOIN (SELECT patient_id, cancels AS category FROM matched) USING (patient_id, category)
    GROUP BY ALL
)
SELECT patient_id,
    count(category)::INT AS categories,
    coalesce(sum(weight), 0)::INT AS charlson_score,
    coalesce(sum(alt_weight), 0)::INT AS charlson_alt_score
FROM index_hospitalization LEFT JOIN counting USING (patient_id)
GROUP BY patient_id
