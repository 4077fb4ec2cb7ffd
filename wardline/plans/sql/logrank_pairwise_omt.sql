-- Log-rank tests between each two therapy scores.
-- uses: compared_outcomes, two_sample_tests
WITH pairs AS (
    SELECT comparison, count(*) AS patients
    FROM compared_outcomes
    WHERE starts_with(comparison, 'pair_')
    GROUP BY comparison
    HAVING count(DISTINCT arm) = 2
)
SELECT comparison[6]::INT AS omt_low, comparison[7]::INT AS omt_high, patients, statistic, p_value,
    least(1, p_value * count(*) OVER ()) AS adjusted_p
FROM pairs JOIN two_sample_tests USING (comparison)
