-- One-year outcome by intensive care.
-- uses: one_year_outcomes
SELECT stratum, count(*) FILTER (event = 1) AS events, count(*) FILTER (event = 0) AS censored,
    count(event) AS patients, 100 * events / nullif(patients, 0) AS mortality_pct
FROM (VALUES ('ICU', [1]), ('Non-ICU', [0]), ('Total', [0, 1])) AS strata (stratum, flags)
LEFT JOIN one_year_outcomes ON list_contains(flags, icu_stay_flag)
GROUP BY stratum
