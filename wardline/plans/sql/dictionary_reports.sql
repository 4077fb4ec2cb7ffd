-- Prevalence and drug use for each disease of the users' dictionaries.
-- uses: dictionary_comorbidities, patient_table
SELECT dictionary_name, disease,
    count(patient_id) AS patients,
    coalesce(100 * patients / nullif((SELECT count(*) FROM patient_table), 0), 0) AS pct_of_cohort,
    count(*) FILTER (icu_stay_flag = 1) AS icu_patients,
    coalesce(100 * icu_patients / nullif((SELECT sum(icu_stay_flag) FROM patient_table), 0), 0) AS pct_of_icu,
    count(*) FILTER (icu_stay_flag = 0) AS non_icu_patients,
    coalesce(100 * non_icu_patients / nullif((SELECT sum(1 - icu_stay_flag) FROM patient_table), 0), 0) AS pct_of_non_icu,
    coalesce(100 * avg(COLUMNS('^(beta_blocker|acei|arb|anti_aldosterone|furosemide)$')), 0) AS 'pct_\1',
    min(omt_score) AS min_omt_score, max(omt_score) AS max_omt_score
FROM (SELECT DISTINCT dictionary_name, disease FROM load_code_dictionary)
LEFT JOIN dictionary_comorbidities USING (dictionary_name, disease)
LEFT JOIN patient_table USING (patient_id)
GROUP BY dictionary_name, disease
