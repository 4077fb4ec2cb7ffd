-- Nulls per regression variable.
-- uses: analysis_frame
SELECT column_name, row_count, row_count - filled AS null_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM analysis_frame)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
