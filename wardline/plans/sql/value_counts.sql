-- Levels and sizes of the grouping variables.
-- uses: patient_table
WITH levels AS (
    SELECT variable, level_value, count(*) AS patients
    FROM (SELECT COLUMNS('^(centre|gender|icu_stay_flag|omt_score|death_flag)$')::VARCHAR FROM patient_table)
    UNPIVOT INCLUDE NULLS (level_value FOR variable IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT variable, (count(level_value) OVER (PARTITION BY variable ORDER BY level_value NULLS FIRST))::INT AS level_no,
    level_value, patients
FROM levels
