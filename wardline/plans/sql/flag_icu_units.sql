-- Wards with their normalised texts and the adult intensive-care flag.
WITH normalized AS (
    SELECT *,
        trim(regexp_replace(translate(lower(coalesce(unit_name, '')), 'éèêëàâçïîôùû', 'eeeeaaciiouu'),
            '[\t-\r\x{85}\pZ]+', ' ', 'g')) AS name_text,
        trim(regexp_replace(translate(lower(coalesce(unit_group, '')), 'éèêëàâçïîôùû', 'eeeeaaciiouu'),
            '[\t-\r\x{85}\pZ]+', ' ', 'g')) AS group_text,
        '|' || name_text || '|' || group_text || '|' AS texts
    FROM unit_mapping
)
SELECT centre, unit_code, unit_name, unit_group, name_text, group_text,
    (
        (
            -- Terms and abbreviations for intensive care.
            regexp_matches(texts,
                'reanimation|soins intensifs|soin intensif|surveillance continue|soins critiques|soin critique')
            OR regexp_matches(texts, '[^\pL\p{Nd}\pM_](rea|usi|usc|usic|usinv)[^\pL\p{Nd}\pM_]')
        )
        -- Terms and abbreviations for the care of children and newborns.
        AND NOT regexp_matches(texts, 'pediatr|neonat|enfant|nourrisson')
        AND NOT regexp_matches(texts, '[^\pL\p{Nd}\pM_](ped|neona)[^\pL\p{Nd}\pM_]')
    )::INT AS icu_unit_flag
FROM normalized
