-- Baseline characteristics with one text column per stratum.
-- uses: baseline_table
SELECT row_no, variable,
    max(cell) FILTER (stratum = 'Whole') AS "Whole",
    max(cell) FILTER (stratum = 'Non-ICU') AS "Non-ICU",
    max(cell) FILTER (stratum = 'ICU') AS "ICU"
FROM baseline_table
GROUP BY ALL
