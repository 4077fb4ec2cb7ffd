-- History hospitalisations of cohort patients.
-- uses: history_hosps, index_hospitalization
SELECT * FROM history_hosps WHERE patient_id IN (SELECT patient_id FROM index_hospitalization)
