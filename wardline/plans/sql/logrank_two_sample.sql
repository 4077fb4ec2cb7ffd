-- The log-rank test by intensive care.
-- uses: two_sample_tests
SELECT observed, expected, variance, statistic, p_value, p_value < 0.05 AS significant
FROM two_sample_tests
WHERE comparison = 'icu'
