-- The log-rank test of arm 1 in every comparison. The tail is Craig's integral, by the midpoint rule.
-- uses: compared_risk_sets
WITH sums AS (
    SELECT comparison, count(DISTINCT stratum) AS strata,
        coalesce(sum(arm_deaths[2]), 0)::BIGINT AS observed,
        coalesce(sum(deaths * shares[2]), 0) AS expected,
        coalesce(sum(day_variance * shares[2] * (1 - shares[2])), 0) AS variance,
        if(variance > 0, (observed - expected) ** 2 / variance, 0) AS statistic
    FROM (FROM compared_risk_sets UNION ALL BY NAME SELECT unnest(['icu', 'icu_within_centre']) AS comparison)
    GROUP BY comparison
)
SELECT *, list_avg([exp(-statistic / 2 / sin((step + 0.5) * pi() / 100000) ** 2) FOR step IN range(50000)]) AS p_value
FROM sums
