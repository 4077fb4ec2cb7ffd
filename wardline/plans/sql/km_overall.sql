-- The one-year curve of the whole cohort.
-- uses: compared_curves
SELECT time_days, at_risk, events, censored, survival, ci_lower, ci_upper
FROM compared_curves
WHERE comparison = 'overall'
