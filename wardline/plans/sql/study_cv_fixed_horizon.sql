-- One-year curves by cardiovascular history, ignoring the last contact.
-- uses: compared_curves
SELECT arm AS cv_history, time_days, at_risk, events, censored, survival
FROM compared_curves
WHERE comparison = 'fixed_horizon' AND events + censored > 0
