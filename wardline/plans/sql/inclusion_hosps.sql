-- Hospitalisations that qualify for the study.
-- uses: collapse_stays
SELECT * FROM collapse_stays WHERE inclusion_flag = 1
