-- Curves and tests by cardiovascular history, in intensive care.
-- uses: compared_curves, two_sample_tests, independence_tests
SELECT arm AS cv_history, time_days, at_risk, events, censored, survival, ci_lower, ci_upper,
    logrank.statistic AS logrank_statistic, logrank.p_value AS logrank_p,
    chi2.statistic AS chi2_statistic, chi2.p_value AS chi2_p
FROM compared_curves
JOIN two_sample_tests AS logrank USING (comparison)
JOIN (SELECT DISTINCT comparison, statistic, p_value FROM independence_tests) AS chi2 USING (comparison)
WHERE comparison = 'cv_in_icu'
