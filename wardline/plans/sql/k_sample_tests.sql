-- The log-rank test across up to four arms, by elimination that skips empty directions.
-- uses: compared_outcomes, compared_risk_sets
WITH sums AS (
    SELECT comparison,
        sum(arm_deaths[1] - deaths * shares[1]) AS u1,
        sum(arm_deaths[2] - deaths * shares[2]) AS u2,
        sum(arm_deaths[3] - deaths * shares[3]) AS u3,
        sum(day_variance * shares[1] * (1 - shares[1])) AS v11,
        sum(day_variance * shares[2] * (1 - shares[2])) AS v22,
        sum(day_variance * shares[3] * (1 - shares[3])) AS v33,
        -sum(day_variance * shares[1] * shares[2]) AS v12,
        -sum(day_variance * shares[1] * shares[3]) AS v13,
        -sum(day_variance * shares[2] * shares[3]) AS v23
    FROM compared_risk_sets
    GROUP BY comparison
),
eliminated AS (
    SELECT comparison, u1, if(v11 > 1e-10, 1 / v11, 0) AS r1,
        u2 - v12 * r1 * u1 AS w2, v22 - v12 * r1 * v12 AS d2, if(d2 > 1e-10, 1 / d2, 0) AS r2,
        v23 - v12 * r1 * v13 AS e23,
        u3 - v13 * r1 * u1 - e23 * r2 * w2 AS w3, v33 - v13 * r1 * v13 - e23 * r2 * e23 AS d3,
        u1 * u1 * r1 + w2 * w2 * r2 + if(d3 > 1e-10, w3 * w3 / d3, 0) AS statistic
    FROM sums
),
tests AS (
    SELECT comparison, count(arm) AS patients, greatest(count(DISTINCT arm) - 1, 0)::INT AS dof,
        coalesce(any_value(statistic), 0) AS statistic
    FROM (SELECT unnest(['omt', 'omt_in_cv', 'omt_in_icu_cv']) AS comparison)
    LEFT JOIN compared_outcomes USING (comparison)
    LEFT JOIN eliminated USING (comparison)
    GROUP BY comparison
)
SELECT *,
    CASE dof
        WHEN 0 THEN 1
        WHEN 2 THEN exp(-statistic / 2)
        ELSE list_avg([exp(-statistic / 2 / sin((step + 0.5) * pi() / 100000) ** 2) FOR step IN range(50000)])
            + if(dof = 3, sqrt(2 * statistic / pi()) * exp(-statistic / 2), 0)
    END AS p_value
FROM tests
