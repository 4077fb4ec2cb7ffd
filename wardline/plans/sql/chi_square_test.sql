-- Independence of intensive care and one-year death.
-- uses: independence_tests
SELECT arm AS icu_stay_flag, event, observed, expected, statistic, dof, p_value
FROM independence_tests
WHERE comparison = 'icu'
