-- The patient list with each patient's latest version.
WITH latest AS (
    FROM patient_update
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY extracted_at DESC, update_id DESC) = 1
)
SELECT * EXCLUDE (update_id, extracted_at), update_id,
    if(patient_id IN (SELECT patient_id FROM patient), 'updated', 'inserted') AS merge_action
FROM latest
UNION ALL
SELECT *, NULL, 'unchanged' FROM patient ANTI JOIN latest USING (patient_id)
