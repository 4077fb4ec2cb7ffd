-- Entries of the dictionaries that are valid JSON; a repeated key keeps its last value.
WITH diseases AS (
    SELECT dictionary_name, entry.key AS disease, arg_max(entry.value, entry.id) AS codes
    FROM code_dictionary, json_each(if(json_valid(json_text), json_text, '{}')) AS entry
    GROUP BY ALL
)
SELECT dictionary_name, disease, entry.key AS code, arg_max(entry.value ->> '$', entry.id) AS label
FROM diseases, json_each(codes) AS entry
GROUP BY ALL
