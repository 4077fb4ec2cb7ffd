-- Each disease with each patient who has it, or once with nulls if nobody does.
-- uses: patient_table
WITH diseases AS (
    SELECT unnest([
        'ischemic_heart_disease', 'atrial_fibrillation', 'heart_failure', 'pacemaker', 'coronary_bypass',
        'chronic_kidney_disease', 'prior_stroke', 'cirrhosis', 'active_cancer', 'immunosuppression',
        'dyslipidemia', 'diabetes'
    ]) AS disease
),
flags AS (
    FROM patient_table UNPIVOT (has FOR disease IN (
        ischemic_heart_disease, atrial_fibrillation, heart_failure, pacemaker, coronary_bypass,
        chronic_kidney_disease, prior_stroke, cirrhosis, active_cancer, immunosuppression, dyslipidemia,
        diabetes
    ))
)
SELECT * FROM diseases LEFT JOIN (FROM flags WHERE has = 1) USING (disease)
