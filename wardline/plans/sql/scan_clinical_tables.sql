-- Rows and nulls per input column.
WITH counts AS (
    SELECT 'patient' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM patient
    UNION ALL BY NAME
    SELECT 'stay' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM stay
    UNION ALL BY NAME
    SELECT 'unit_mapping' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM unit_mapping
    UNION ALL BY NAME
    SELECT 'document_data' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM document_data
    UNION ALL BY NAME
    SELECT 'traitement' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM traitement
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM counts UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
