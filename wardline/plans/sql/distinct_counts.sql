-- Distinct and repeated values of the key and code columns.
WITH frequencies (table_name, column_name, counts, nulls) AS (
    SELECT 'patient', 'patient_id', map_values(histogram(patient_id)),
        count(*) - count(patient_id) FROM patient
    UNION ALL
    SELECT 'stay', 'patient_id', map_values(histogram(patient_id)),
        count(*) - count(patient_id) FROM stay
    UNION ALL
    SELECT 'stay', 'hosp_id', map_values(histogram(hosp_id)),
        count(*) - count(hosp_id) FROM stay
    UNION ALL
    SELECT 'stay', 'stay_id', map_values(histogram(stay_id)),
        count(*) - count(stay_id) FROM stay
    UNION ALL
    SELECT 'unit_mapping', 'unit_code', map_values(histogram(unit_code)),
        count(*) - count(unit_code) FROM unit_mapping
    UNION ALL
    SELECT 'document_data', 'patient_id', map_values(histogram(patient_id)),
        count(*) - count(patient_id) FROM document_data
    UNION ALL
    SELECT 'document_data', 'document_data_id', map_values(histogram(document_data_id)),
        count(*) - count(document_data_id) FROM document_data
    UNION ALL
    SELECT 'document_data', 'concept_code', map_values(histogram(concept_code)),
        count(*) - count(concept_code) FROM document_data
    UNION ALL
    SELECT 'traitement', 'patient_id', map_values(histogram(patient_id)),
        count(*) - count(patient_id) FROM traitement
    UNION ALL
    SELECT 'traitement', 'ent_id', map_values(histogram(ent_id)),
        count(*) - count(ent_id) FROM traitement
    UNION ALL
    SELECT 'traitement', 'code_atc', map_values(histogram(code_atc)),
        count(*) - count(code_atc) FROM traitement
)
SELECT table_name, column_name,
    coalesce(len(counts), 0) AS distinct_values,
    coalesce(len([n FOR n IN counts IF n > 1]), 0) AS repeated_values,
    nulls > 0 AS has_null
FROM frequencies
