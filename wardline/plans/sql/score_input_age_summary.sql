-- The distribution of age over the score input.
-- uses: score_input
SELECT count(*) AS input_rows, count(age) AS n, avg(age) AS mean_age, stddev_samp(age) AS sd_age, min(age) AS min_age,
    quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q3,
    max(age) AS max_age
FROM (SELECT age_at_admission AS age FROM score_input)
