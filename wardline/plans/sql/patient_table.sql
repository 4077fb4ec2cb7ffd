-- One row per included patient.
-- uses: index_hospitalization, patient_comorbidities, patient_treatments
-- uses: cohort_demographics, charlson_index, frailty_score
SELECT index_hospitalization.*,
    patient_comorbidities.* EXCLUDE (patient_id, cv_history),
    coalesce(beta_blocker, 0) AS beta_blocker,
    coalesce(acei, 0) AS acei,
    coalesce(arb, 0) AS arb,
    coalesce(anti_aldosterone, 0) AS anti_aldosterone,
    coalesce(furosemide, 0) AS furosemide,
    gender, birth_date, death_date, age_at_admission, charlson_score, hfrs_score,
    coalesce(omt_score, 0) AS omt_score,
    death_flag
FROM index_hospitalization
JOIN patient_comorbidities USING (patient_id)
JOIN cohort_demographics USING (patient_id)
JOIN charlson_index USING (patient_id)
JOIN frailty_score USING (patient_id)
LEFT JOIN patient_treatments USING (patient_id)
