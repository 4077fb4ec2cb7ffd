-- Cohort patients per disease of the users' dictionaries.
-- uses: history_with_diagnoses, load_code_dictionary
SELECT dictionary_name, disease, patient_id,
    count(DISTINCT (hosp_id, centre)) AS hospitalizations,
    count(DISTINCT code) AS codes
FROM history_with_diagnoses JOIN load_code_dictionary ON concept_code = code AND code <> ''
GROUP BY ALL
