-- One-year curves by intensive care.
-- uses: compared_curves
SELECT arm AS icu_stay_flag, time_days, at_risk, events, censored, survival, ci_lower, ci_upper
FROM compared_curves
WHERE comparison = 'icu'
