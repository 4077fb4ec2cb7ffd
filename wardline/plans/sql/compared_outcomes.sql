-- The patients of every survival comparison, each with their stratum and arm.
-- uses: one_year_outcomes, followup_by_rule, patient_comorbidities, index_hospitalization
WITH one_year AS (
    SELECT time_days, event, unnest([
        {'comparison': 'overall', 'stratum': '', 'arm': 0},
        ('icu', '', icu_stay_flag),
        ('icu_within_centre', centre, icu_stay_flag),
        ('cv_in_icu', '', if(icu_stay_flag = 1, cv_history, NULL)),
        ('cv_outside_icu', '', if(icu_stay_flag = 0, cv_history, NULL)),
        ('omt', '', omt_score),
        ('omt_in_cv', '', if(cv_history = 1, omt_score, NULL)),
        ('omt_in_icu_cv', '', if(cv_history = 1 AND icu_stay_flag = 1, omt_score, NULL))
    ], recursive := true)
    FROM one_year_outcomes
)
SELECT comparison, stratum, arm, time_days, event FROM one_year WHERE arm IS NOT NULL
UNION ALL
SELECT followup_rule, '', cv_history, time_days, event
FROM followup_by_rule JOIN patient_comorbidities USING (patient_id)
WHERE time_days >= 0
UNION ALL
SELECT 'admitted_' || year(hosp_admission_datetime), centre, icu_stay_flag, time_days, event
FROM followup_by_rule JOIN index_hospitalization USING (patient_id)
WHERE time_days >= 0 AND followup_rule = 'open_ended'
UNION ALL
SELECT 'pair_' || low || high, '', (omt_score = high)::INT, time_days, event
FROM one_year_outcomes, range(4) AS lows (low), range(4) AS highs (high)
WHERE low < high AND omt_score IN (low, high)
