-- Hospitalisations extracted as history only.
-- uses: collapse_stays
SELECT * FROM collapse_stays WHERE inclusion_flag = 0
