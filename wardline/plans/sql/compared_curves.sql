-- The Kaplan-Meier curve of every arm, from day 0.
-- uses: compared_outcomes
WITH days AS (
    SELECT comparison, stratum, arm, time_days,
        count(*) FILTER (event = 1) AS events, count(*) FILTER (event = 0) AS censored
    FROM (FROM compared_outcomes UNION ALL SELECT DISTINCT comparison, stratum, arm, 0, NULL FROM compared_outcomes)
    GROUP BY ALL
),
risk_sets AS (
    SELECT comparison, stratum, arm, time_days,
        (sum(events + censored) OVER (PARTITION BY comparison, stratum, arm ORDER BY time_days DESC))::BIGINT
            AS at_risk,
        events, censored
    FROM days
),
curves AS (
    SELECT *, product(1 - events / at_risk) OVER so_far AS survival,
        sum(events / nullif(at_risk * (at_risk - events), 0)) OVER so_far AS greenwood,
        if(survival IN (0, 1), 0, 1.959964 * sqrt(greenwood) / abs(ln(nullif(survival, 0)))) AS spread
    FROM risk_sets
    WINDOW so_far AS (PARTITION BY comparison, stratum, arm ORDER BY time_days)
)
SELECT * EXCLUDE (greenwood, spread), pow(survival, exp(spread)) AS ci_lower, pow(survival, exp(-spread)) AS ci_upper
FROM curves
