-- Drug classes and therapy score per patient.
-- uses: flag_treatments
SELECT patient_id,
    max(beta_blocker) AS beta_blocker,
    max(acei) AS acei,
    max(arb) AS arb,
    max(anti_aldosterone) AS anti_aldosterone,
    max(furosemide) AS furosemide,
    max(beta_blocker) + greatest(max(acei), max(arb)) + max(anti_aldosterone) AS omt_score
FROM flag_treatments
GROUP BY patient_id
