-- Frequent sets of diagnosis stems, with their mortality and lift.
-- uses: history_with_diagnoses, followup_fixed_horizon
WITH RECURSIVE followed AS (
    SELECT patient_id, event, count(*) OVER () AS n FROM followup_fixed_horizon WHERE time_days >= 0
), held AS (
    SELECT *, count(*) OVER (PARTITION BY stem) / n AS share
    FROM (
        SELECT DISTINCT patient_id, event, n, left(concept_code, 3) AS stem
        FROM followed JOIN history_with_diagnoses USING (patient_id)
        WHERE concept_code != ''
    )
), carriers AS (
    SELECT patient_id, event, [stem] AS stems, n * share AS by_chance FROM held
    UNION ALL
    SELECT patient_id, held.event, list_append(stems, stem), by_chance * share
    FROM carriers JOIN held USING (patient_id)
    WHERE stem > stems[-1]
    QUALIFY count(*) OVER (PARTITION BY stems, stem) >= greatest(5, n / 1000)
)
SELECT stems, len(stems)::INT AS stem_count, count(*) AS patients, sum(event) AS events,
    100 * events / patients AS mortality_pct, patients / min(by_chance) AS lift
FROM carriers
WHERE len(stems) > 1
GROUP BY stems
