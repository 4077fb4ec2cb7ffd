-- Disease flags and cardiovascular history per cohort patient.
-- uses: index_hospitalization, hosp_comorbidities
WITH flags AS (
    SELECT patient_id, coalesce(max(COLUMNS(* EXCLUDE (patient_id, hosp_id, centre))), 0)
    FROM (SELECT patient_id FROM index_hospitalization) LEFT JOIN hosp_comorbidities USING (patient_id)
    GROUP BY patient_id
)
SELECT *,
    greatest(ischemic_heart_disease, atrial_fibrillation, heart_failure, pacemaker, coronary_bypass, prior_stroke)
        AS cv_history
FROM flags
