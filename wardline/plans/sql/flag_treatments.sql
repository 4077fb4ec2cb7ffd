-- Drug mentions with their class flags.
SELECT patient_id, text_id, ent_name, code AS code_atc, dose, frequency_duration,
    (code LIKE 'C07%')::INT AS beta_blocker,
    (code LIKE 'C09A%' OR code LIKE 'C09B%')::INT AS acei,
    ((code LIKE 'C09C%' OR code LIKE 'C09D%') AND code NOT LIKE 'C09DX04%')::INT AS arb,
    (code LIKE 'C03DA%')::INT AS anti_aldosterone,
    (code LIKE 'C03CA01%')::INT AS furosemide
FROM (SELECT *, upper(coalesce(code_atc, '')) AS code FROM traitement)
