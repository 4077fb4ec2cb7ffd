-- The share of each disease's patients on each drug class.
-- uses: patients_by_disease
SELECT disease, drug, count(patient_id) AS patients, count(*) FILTER (takes = 1) AS treated,
    coalesce(100 * treated / nullif(patients, 0), 0) AS pct
FROM patients_by_disease
UNPIVOT INCLUDE NULLS (takes FOR drug IN (beta_blocker, acei, arb, anti_aldosterone, furosemide))
GROUP BY disease, drug
