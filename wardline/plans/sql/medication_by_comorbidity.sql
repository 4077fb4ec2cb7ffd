-- Drug use per cardiovascular disease.
-- uses: patients_by_disease, patient_table
SELECT disease,
    count(patient_id) AS patients,
    coalesce(100 * count(patient_id) / nullif((SELECT count(*) FROM patient_table), 0), 0) AS pct_of_cohort,
    coalesce(100 * sum(beta_blocker) / patients, 0) AS pct_beta_blocker,
    coalesce(100 * sum(acei) / patients, 0) AS pct_acei,
    coalesce(100 * sum(arb) / patients, 0) AS pct_arb,
    coalesce(100 * sum(anti_aldosterone) / patients, 0) AS pct_anti_aldosterone,
    coalesce(100 * sum(furosemide) / patients, 0) AS pct_furosemide,
    min(omt_score) AS min_omt_score,
    max(omt_score) AS max_omt_score
FROM patients_by_disease
WHERE disease IN (
    'ischemic_heart_disease', 'atrial_fibrillation', 'heart_failure', 'pacemaker', 'coronary_bypass',
    'prior_stroke'
)
GROUP BY disease
