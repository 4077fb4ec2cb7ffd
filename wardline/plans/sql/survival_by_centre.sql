-- Long-term curves per centre, year of admission and intensive care.
-- uses: compared_curves
SELECT stratum AS centre, comparison[10:]::INT AS admission_year, arm AS icu_stay_flag,
    time_days, at_risk, events, censored, survival, ci_lower, ci_upper
FROM compared_curves
WHERE starts_with(comparison, 'admitted_')
