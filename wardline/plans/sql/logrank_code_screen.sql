-- A log-rank test per history code stem, with the Benjamini-Hochberg adjustment.
-- uses: followup_fixed_horizon, score_input
WITH outcomes AS (FROM followup_fixed_horizon WHERE time_days >= 0),
days AS (
    SELECT time_days AS day, sum(event) AS deaths, sum(count(*)) OVER (ORDER BY time_days DESC) AS at_risk
    FROM outcomes
    GROUP BY time_days
),
carriers AS (SELECT DISTINCT patient_id, left(concept_code, 3) AS code_stem FROM score_input WHERE concept_code <> ''),
stem_days AS (
    SELECT code_stem, day, deaths, at_risk, count(*) / at_risk AS share,
        count(*) FILTER (time_days = day) AS leaving, count(*) FILTER (time_days = day AND event = 1) AS dying
    FROM carriers JOIN outcomes USING (patient_id) JOIN days ON day <= time_days
    GROUP BY code_stem, day, deaths, at_risk
),
sums AS (
    SELECT code_stem, sum(leaving)::BIGINT AS patients, sum(dying)::BIGINT AS observed, sum(deaths * share) AS expected,
        sum(deaths * share * (1 - share) * (at_risk - deaths) / nullif(at_risk - 1, 0)) AS variance,
        if(variance > 0, (observed - expected) ** 2 / variance, 0) AS statistic
    FROM stem_days
    GROUP BY code_stem
),
tests AS (
    SELECT * EXCLUDE (variance),
        list_avg([exp(-statistic / 2 / sin((step + 0.5) * pi() / 100000) ** 2) FOR step IN range(50000)]) AS p_value
    FROM sums
),
ranked AS (SELECT *, count(*) OVER () / row_number() OVER (ORDER BY p_value) AS factor FROM tests)
SELECT * EXCLUDE (factor), min(p_value * factor) OVER (ORDER BY factor) AS q_value FROM ranked
