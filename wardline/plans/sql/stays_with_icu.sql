-- Ward visits with the labels of their ward.
-- uses: flag_icu_units
SELECT stay.*, unit_name, unit_group, coalesce(icu_unit_flag, 0) AS icu_unit_flag
FROM stay LEFT JOIN flag_icu_units USING (centre, unit_code)
