-- Days alive and out of hospital by intensive care, with the Mann-Whitney test.
-- uses: hospital_days
WITH counts AS (
    SELECT icu_stay_flag, days_out, count(*) AS patients FROM hospital_days GROUP BY ALL
), ties AS (
    SELECT sum(tied) AS n, sum(tied ** 3 - tied) AS correction
    FROM (SELECT count(*) AS tied FROM hospital_days GROUP BY days_out)
), compared AS (
    SELECT sum(icu.patients * other.patients) AS pairs,
        sum(icu.patients * other.patients * (1 + sign(icu.days_out - other.days_out)) / 2) / pairs AS superiority
    FROM counts AS icu, counts AS other
    WHERE icu.icu_stay_flag = 1 AND other.icu_stay_flag = 0
), test AS (
    SELECT superiority,
        if(superiority = 0.5, 0, (superiority - 0.5) / sqrt((n + 1 - correction / n / (n - 1)) / 12 / pairs)) AS z
    FROM compared, ties
)
SELECT *
FROM counts, (
    SELECT *, list_avg([exp(-z * z / 2 / sin((step + 0.5) * pi() / 100000) ** 2) FOR step IN range(50000)]) AS p_value
    FROM test
)
