-- The regression frame without nulls.
-- uses: analysis_frame
SELECT * FROM analysis_frame WHERE COLUMNS(*) IS NOT NULL
