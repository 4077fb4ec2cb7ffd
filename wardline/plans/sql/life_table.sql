-- The monthly life table of the first year.
-- uses: followup_fixed_horizon
WITH endings AS (
    SELECT event, greatest(1, ceil(12 * time_days / 365)) AS last_month FROM followup_fixed_horizon WHERE time_days >= 0
)
SELECT month_no::INT AS month_no,
    count(last_month) AS at_risk,
    count(*) FILTER (last_month = month_no AND event = 1) AS observed,
    count(*) FILTER (last_month = month_no AND event = 0) AS censored,
    observed + censored AS removed
FROM range(1, 13) AS months (month_no) LEFT JOIN endings ON last_month >= month_no
GROUP BY month_no
