-- One-year deaths by therapy score under three scoring rules.
-- uses: index_hospitalization, followup_fixed_horizon
WITH mentions AS (
    SELECT patient_id, upper(code_atc) AS code,
        if(ent_start BETWEEN 10000000 AND 99999999, try_strptime(ent_start::VARCHAR, '%Y%m%d')::DATE, NULL) AS started
    FROM traitement
),
rules AS (SELECT unnest(['all_time', 'before_admission', 'four_classes']) AS omt_rule),
counted AS (
    SELECT omt_rule, patient_id, event,
        CASE
            WHEN omt_rule = 'before_admission' AND (started < hosp_admission_datetime::DATE) IS NOT TRUE THEN NULL
            WHEN code LIKE 'C07%' THEN 'beta'
            WHEN code LIKE 'C09DX04%' AND omt_rule <> 'four_classes' THEN NULL
            WHEN regexp_matches(code, '^C09[A-D]') THEN 'angiotensin'
            WHEN code LIKE 'C03DA%' THEN 'aldosterone'
            WHEN code LIKE 'A10BK%' AND omt_rule = 'four_classes' THEN 'sglt2'
        END AS pillar
    FROM rules, followup_fixed_horizon
    JOIN index_hospitalization USING (patient_id)
    LEFT JOIN mentions USING (patient_id)
    WHERE time_days >= 0
),
scored AS (SELECT omt_rule, patient_id, event, count(DISTINCT pillar) AS omt_score FROM counted GROUP BY ALL)
SELECT omt_rule, omt_score::INT AS omt_score,
    count(patient_id) AS patients,
    count(*) FILTER (event = 1) AS events,
    100 * events / nullif(patients, 0) AS mortality_pct
FROM (SELECT omt_rule, unnest(range(5)) AS omt_score FROM rules) LEFT JOIN scored USING (omt_rule, omt_score)
GROUP BY omt_rule, omt_score
