-- The concordance of three scores with long-term survival, over explicit pairs.
-- uses: patient_table, followup_open_ended
WITH scored AS (
    FROM (FROM patient_table JOIN followup_open_ended USING (patient_id) WHERE time_days >= 0)
    UNPIVOT (value FOR score IN (age_at_admission, charlson_score, hfrs_score))
),
pairs AS (
    SELECT dead.score, sign(dead.value - other.value) AS direction, count(*) AS pairs
    FROM scored AS dead
    JOIN scored AS other ON dead.score = other.score AND other.time_days - other.event >= dead.time_days
    WHERE dead.event = 1
    GROUP BY ALL
)
SELECT score, (SELECT count(*) FROM scored WHERE scored.score = scores.score) AS patients,
    coalesce(sum(pairs) FILTER (direction = 1), 0)::BIGINT AS concordant,
    coalesce(sum(pairs) FILTER (direction = -1), 0)::BIGINT AS discordant,
    coalesce(sum(pairs) FILTER (direction = 0), 0)::BIGINT AS tied,
    (concordant + tied / 2) / sum(pairs) AS c_index
FROM (SELECT unnest(['age_at_admission', 'charlson_score', 'hfrs_score']) AS score) AS scores
LEFT JOIN pairs USING (score)
GROUP BY score
