-- The Charlson index with age points, for patients with a history code.
-- uses: charlson_index, cohort_demographics, score_input
SELECT patient_id, age_at_admission, charlson_score,
    CASE
        WHEN age_at_admission < 50 THEN 0
        WHEN age_at_admission >= 80 THEN 4
        ELSE age_at_admission // 10 - 4
    END AS age_points,
    charlson_score + age_points AS adjusted_score
FROM charlson_index JOIN cohort_demographics USING (patient_id)
WHERE patient_id IN (SELECT patient_id FROM score_input)
