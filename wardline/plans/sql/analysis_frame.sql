-- The numeric variables of the regressions.
-- uses: one_year_outcomes
SELECT patient_id, time_days, event, CASE gender WHEN 'M' THEN 1 WHEN 'F' THEN 0 END AS male,
    age_at_admission, charlson_score, hfrs_score, icu_stay_flag, cv_history, furosemide, omt_score
FROM one_year_outcomes
