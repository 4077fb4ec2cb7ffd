-- The log-rank test across therapy scores.
-- uses: k_sample_tests
SELECT patients, dof, statistic, p_value FROM k_sample_tests WHERE comparison = 'omt'
