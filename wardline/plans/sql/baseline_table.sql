-- Baseline characteristics by intensive care.
-- uses: patient_table
WITH variables AS (
    SELECT unnest(names) AS variable, generate_subscripts(names, 1)::INT AS row_no
    FROM (SELECT [
        'patients', 'age_at_admission', 'charlson_score', 'hfrs_score', 'ischemic_heart_disease',
        'atrial_fibrillation', 'heart_failure', 'pacemaker', 'coronary_bypass', 'prior_stroke', 'beta_blocker',
        'acei', 'arb', 'anti_aldosterone'
    ] AS names)
),
strata (stratum, flags) AS (VALUES ('Whole', [0, 1]), ('Non-ICU', [0]), ('ICU', [1])),
patients AS (
    SELECT icu_stay_flag, [
        1, age_at_admission, charlson_score, hfrs_score, ischemic_heart_disease, atrial_fibrillation,
        heart_failure, pacemaker, coronary_bypass, prior_stroke, beta_blocker, acei, arb, anti_aldosterone
    ] AS measures
    FROM patient_table
),
sorted AS (
    SELECT row_no, variable, stratum, count(icu_stay_flag) AS size, count(measures[row_no]) AS known,
        count(*) FILTER (measures[row_no] = 1) AS ones,
        if(row_no BETWEEN 2 AND 4 AND known > 0, list(measures[row_no] ORDER BY measures[row_no]), NULL) AS ascending
    FROM variables, strata LEFT JOIN patients ON list_contains(flags, icu_stay_flag)
    GROUP BY row_no, variable, stratum
)
SELECT row_no, variable, stratum,
    if(row_no BETWEEN 2 AND 4, known, ones) AS n,
    CASE WHEN row_no > 4 THEN coalesce(100 * ones / nullif(size, 0), 0) END AS pct,
    (ascending[(known + 1) // 2] + ascending[known // 2 + 1]) / 2 AS median,
    ascending[floor((known - 1) * 0.25 + 0.5)::BIGINT + 1] AS q1,
    ascending[floor((known - 1) * 0.75 + 0.5)::BIGINT + 1] AS q3,
    CASE
        WHEN row_no = 1 THEN n::VARCHAR
        WHEN row_no <= 4 THEN printf('%.1f [%.1f-%.1f]', median, q1, q3)
        ELSE printf('%d (%.1f%%)', n, pct)
    END AS cell
FROM sorted
