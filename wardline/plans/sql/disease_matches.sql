-- Each disease with the history codes that start with one of its codes, or once with null if there are none.
-- `exact` marks those that count under the study's rule: the listed codes, and for cancer their subcodes too.
-- uses: history_with_diagnoses
WITH diseases (disease, codes) AS (
    -- The undotted ICD-10 codes of each disease.
    VALUES
        ('ischemic_heart_disease', [
            'I20', 'I21', 'I22', 'I25', 'I251', 'I252', 'I253', 'I254', 'I255', 'I256', 'I258', 'I259'
        ]),
        ('atrial_fibrillation', ['I48', 'I480', 'I481', 'I482', 'I483', 'I484', 'I489']),
        ('heart_failure', ['I50', 'I500', 'I501', 'I509']),
        ('pacemaker', ['Z950', 'Z450', 'T821']),
        ('coronary_bypass', ['Z951']),
        ('chronic_kidney_disease', ['N18', 'N181', 'N182', 'N183', 'N184', 'N185', 'N189']),
        ('prior_stroke', ['Z867', 'I61', 'I63', 'I690', 'I691', 'I692', 'I693', 'I694', 'I698']),
        ('cirrhosis', ['K703', 'K717', 'K740', 'K741', 'K742', 'K743', 'K744', 'K745', 'K746']),
        ('active_cancer', [printf('C%02d', number) FOR number IN range(98)]),
        ('immunosuppression', ['B20', 'Z94', 'Z796', 'D840', 'D841', 'D848', 'D849']),
        ('dyslipidemia', ['E78', 'E780', 'E781', 'E782', 'E783', 'E784', 'E785', 'E786', 'E788', 'E789']),
        ('diabetes', [
            'E10', 'E100', 'E101', 'E102', 'E103', 'E104', 'E105', 'E106', 'E107', 'E108', 'E109',
            'E11', 'E110', 'E111', 'E112', 'E113', 'E114', 'E115', 'E116', 'E117', 'E118', 'E119',
            'E12', 'E120', 'E121', 'E122', 'E123', 'E124', 'E125', 'E126', 'E127', 'E128', 'E129',
            'E13', 'E130', 'E131', 'E132', 'E133', 'E134', 'E135', 'E136', 'E137', 'E138', 'E139'
        ])
)
SELECT disease, concept_code, concept_code = code OR disease = 'active_cancer' AS exact
FROM (SELECT disease, unnest(codes) AS code FROM diseases)
LEFT JOIN (SELECT DISTINCT concept_code FROM history_with_diagnoses) ON starts_with(concept_code, code)
