-- Rows and patients at each stage of the cohort build.
-- uses: score_input
SELECT 1 AS stage_no, 'stays' AS stage, count(*) AS row_count, count(DISTINCT patient_id) AS patients FROM stay
UNION ALL SELECT 2, 'hospitalizations', count(*), count(DISTINCT patient_id) FROM collapse_stays
UNION ALL SELECT 3, 'inclusions', count(*), count(DISTINCT patient_id) FROM inclusion_hosps
UNION ALL SELECT 4, 'cohort', count(*), count(DISTINCT patient_id) FROM index_hospitalization
UNION ALL SELECT 5, 'history', count(*), count(DISTINCT patient_id) FROM history_hosps
UNION ALL SELECT 6, 'cohort_history', count(*), count(DISTINCT patient_id) FROM history_of_included
UNION ALL SELECT 7, 'diagnoses', count(*), count(DISTINCT patient_id) FROM extract_diagnoses
UNION ALL SELECT 8, 'history_diagnoses', count(*), count(DISTINCT patient_id) FROM history_with_diagnoses
UNION ALL SELECT 9, 'score_input', count(*), count(DISTINCT patient_id) FROM score_input
