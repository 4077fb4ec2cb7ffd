-- Observed days per drug class, counted day by day.
-- uses: followup_fixed_horizon, index_hospitalization, flag_treatments
WITH mentions AS (
    SELECT patient_id, upper(code_atc) AS code_atc,
        if(ent_start BETWEEN 10000000 AND 99999999, try_strptime(ent_start::VARCHAR, '%Y%m%d')::DATE, NULL) AS started,
        if(ent_end BETWEEN 10000000 AND 99999999, try_strptime(ent_end::VARCHAR, '%Y%m%d')::DATE, NULL) AS ended
    FROM traitement
), observed AS (
    SELECT patient_id, time_days, hosp_admission_datetime::DATE + unnest(range(time_days))::INT AS day
    FROM followup_fixed_horizon JOIN index_hospitalization USING (patient_id)
), days AS (
    SELECT observed.patient_id, time_days, day,
        coalesce(max(COLUMNS('^(beta_blocker|acei|arb|anti_aldosterone|furosemide)$')), 0) AS '\1'
    FROM observed
    LEFT JOIN mentions ON mentions.patient_id = observed.patient_id AND day BETWEEN started AND greatest(started, ended)
    LEFT JOIN (SELECT DISTINCT code_atc, beta_blocker, acei, arb, anti_aldosterone, furosemide FROM flag_treatments)
        USING (code_atc)
    GROUP BY ALL
)
SELECT patient_id, time_days, sum(beta_blocker)::INT AS beta_blocker_days, sum(acei)::INT AS acei_days,
    sum(arb)::INT AS arb_days, sum(anti_aldosterone)::INT AS anti_aldosterone_days,
    sum(furosemide)::INT AS furosemide_days, count(*) FILTER (score = 3)::INT AS full_omt_days, avg(score) AS mean_omt_score
FROM (SELECT *, beta_blocker + greatest(acei, arb) + anti_aldosterone AS score FROM days)
GROUP BY ALL
