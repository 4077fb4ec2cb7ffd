-- Cardiovascular history against one-year vital status, with margins.
-- uses: one_year_outcomes
SELECT level, count(*) FILTER (event = 0) AS alive, count(*) FILTER (event = 1) AS dead, count(*) AS total
FROM (SELECT event, unnest([cv_history::VARCHAR, 'Total']) AS level FROM one_year_outcomes)
GROUP BY level
