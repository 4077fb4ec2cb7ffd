-- Distinct diagnosis codes per hospitalisation.
SELECT DISTINCT patient_id, hosp_id, centre, concept_code
FROM document_data
WHERE terminology_code = 'CIM-10' OR lower(terminology_code) = 'cim10'
