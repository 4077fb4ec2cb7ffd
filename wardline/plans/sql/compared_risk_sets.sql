-- Per comparison, stratum and day: the deaths, their variance, and each arm's deaths and share at risk.
-- uses: compared_outcomes
WITH days AS (
    SELECT comparison, stratum, time_days, sum(event) AS deaths,
        sum(count(*)) OVER later AS at_risk,
        [sum(event * (arm = 0)::INT), sum(event * (arm = 1)::INT), sum(event * (arm = 2)::INT)] AS arm_deaths,
        [
            sum(count(*) FILTER (arm = 0)) OVER later / at_risk,
            sum(count(*) FILTER (arm = 1)) OVER later / at_risk,
            sum(count(*) FILTER (arm = 2)) OVER later / at_risk
        ] AS shares
    FROM compared_outcomes
    GROUP BY comparison, stratum, time_days
    WINDOW later AS (PARTITION BY comparison, stratum ORDER BY time_days DESC)
)
SELECT *, if(at_risk > 1, deaths * (at_risk - deaths) / (at_risk - 1), 0) AS day_variance FROM days
