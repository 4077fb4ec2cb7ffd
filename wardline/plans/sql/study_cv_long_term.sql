-- Long-term curves by cardiovascular history.
-- uses: compared_curves
SELECT arm AS cv_history, time_days, at_risk, events, censored, survival
FROM compared_curves
WHERE comparison = 'open_ended' AND events + censored > 0
