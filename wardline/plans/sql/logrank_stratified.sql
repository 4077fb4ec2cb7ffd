-- The log-rank test by intensive care within centres.
-- uses: two_sample_tests
SELECT strata, observed, expected, variance, statistic, p_value
FROM two_sample_tests
WHERE comparison = 'icu_within_centre'
