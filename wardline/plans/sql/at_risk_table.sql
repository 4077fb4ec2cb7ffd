-- Numbers at risk by therapy score.
-- uses: one_year_outcomes
SELECT omt_score, tick_day,
    count(*) FILTER (time_days > tick_day) AS at_risk,
    count(*) FILTER (time_days <= tick_day AND event = 1) AS events,
    count(*) FILTER (time_days <= tick_day AND event = 0) AS censored
FROM (SELECT *, unnest([0, 50, 100, 150, 200, 250, 300, 350, 365]) AS tick_day FROM one_year_outcomes)
GROUP BY ALL
