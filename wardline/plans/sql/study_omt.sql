-- Curves and log-rank test by therapy score.
-- uses: compared_curves, k_sample_tests
SELECT arm AS omt_score, time_days, at_risk, events, censored, survival, ci_lower, ci_upper,
    statistic AS logrank_statistic, dof AS logrank_dof, p_value AS logrank_p
FROM compared_curves JOIN k_sample_tests USING (comparison)
WHERE comparison = 'omt'
