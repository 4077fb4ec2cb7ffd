-- The twelve disease flags per history hospitalisation.
-- uses: history_with_diagnoses, disease_matches
SELECT patient_id, hosp_id, centre,
    max(if(disease = 'ischemic_heart_disease', 1, 0)) AS ischemic_heart_disease,
    max(if(disease = 'atrial_fibrillation', 1, 0)) AS atrial_fibrillation,
    max(if(disease = 'heart_failure', 1, 0)) AS heart_failure,
    max(if(disease = 'pacemaker', 1, 0)) AS pacemaker,
    max(if(disease = 'coronary_bypass', 1, 0)) AS coronary_bypass,
    max(if(disease = 'chronic_kidney_disease', 1, 0)) AS chronic_kidney_disease,
    max(if(disease = 'prior_stroke', 1, 0)) AS prior_stroke,
    max(if(disease = 'cirrhosis', 1, 0)) AS cirrhosis,
    max(if(disease = 'active_cancer', 1, 0)) AS active_cancer,
    max(if(disease = 'immunosuppression', 1, 0)) AS immunosuppression,
    max(if(disease = 'dyslipidemia', 1, 0)) AS dyslipidemia,
    max(if(disease = 'diabetes', 1, 0)) AS diabetes
FROM history_with_diagnoses LEFT JOIN (FROM disease_matches WHERE exact) USING (concept_code)
GROUP BY ALL
