-- Rows whose keys find no partner.
SELECT 'stay_patient' AS check_name, (SELECT count(*) FROM stay) AS rows_checked,
    count(*) AS rows_failed, count(DISTINCT patient_id) AS patients_affected
FROM stay ANTI JOIN patient USING (patient_id)
UNION ALL
SELECT 'stay_unit' AS check_name, (SELECT count(*) FROM stay) AS rows_checked,
    count(*) AS rows_failed, count(DISTINCT patient_id) AS patients_affected
FROM stay ANTI JOIN unit_mapping USING (centre, unit_code)
UNION ALL
SELECT 'fact_patient' AS check_name, (SELECT count(*) FROM document_data) AS rows_checked,
    count(*) AS rows_failed, count(DISTINCT patient_id) AS patients_affected
FROM document_data ANTI JOIN patient USING (patient_id)
UNION ALL
SELECT 'fact_hospitalization' AS check_name, (SELECT count(*) FROM document_data) AS rows_checked,
    count(*) AS rows_failed, count(DISTINCT patient_id) AS patients_affected
FROM document_data ANTI JOIN stay USING (patient_id, hosp_id, centre)
UNION ALL
SELECT 'treatment_patient' AS check_name, (SELECT count(*) FROM traitement) AS rows_checked,
    count(*) AS rows_failed, count(DISTINCT patient_id) AS patients_affected
FROM traitement ANTI JOIN patient USING (patient_id)
