-- Drug mentions with their own or their name's majority code, and the therapy score before and after.
-- uses: patient_treatments
WITH mentions AS (
    SELECT DISTINCT ent_id, patient_id, nullif(trim(upper(code_atc), ' '), '') AS own,
        trim(regexp_replace(translate(lower(coalesce(ent_name, '')), 'éèêëàâçïîôùû', 'eeeeaaciiouu'),
            '[\t-\r\x{85}\pZ]+', ' ', 'g')) AS name
    FROM traitement
), majorities AS (
    SELECT name, own AS majority
    FROM mentions
    WHERE own IS NOT NULL AND name != ''
    GROUP BY name, own
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY name)
), resolved AS (
    SELECT ent_id, patient_id, coalesce(own, majority) AS resolved_atc,
        CASE WHEN own IS NOT NULL THEN 'own' WHEN majority IS NOT NULL THEN 'name' ELSE 'none' END AS code_source
    FROM mentions LEFT JOIN majorities USING (name)
)
SELECT resolved.*, omt_score AS omt_before,
    count(DISTINCT CASE
        WHEN resolved_atc LIKE 'C07%' THEN 'beta-blocker'
        WHEN regexp_matches(resolved_atc, '^C09[A-D]') AND resolved_atc NOT LIKE 'C09DX04%' THEN 'ACE inhibitor or ARB'
        WHEN resolved_atc LIKE 'C03DA%' THEN 'aldosterone antagonist'
    END) OVER (PARTITION BY patient_id)::INT AS omt_after
FROM resolved JOIN patient_treatments USING (patient_id)
