-- One-year curves by cardiovascular history, censored at the last contact.
-- uses: compared_curves
SELECT arm AS cv_history, time_days, at_risk, events, censored, survival
FROM compared_curves
WHERE comparison = 'last_seen_horizon' AND events + censored > 0
