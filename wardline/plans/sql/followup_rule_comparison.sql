-- Survival by cardiovascular history under each follow-up rule.
-- uses: compared_curves
SELECT comparison AS followup_rule, arm AS cv_history,
    sum(events + censored)::BIGINT AS patients,
    sum(events)::BIGINT AS events,
    sum(time_days * (events + censored))::BIGINT AS person_days,
    arg_max(survival, time_days) FILTER (time_days <= 30) AS survival_30,
    arg_max(survival, time_days) FILTER (time_days <= 90) AS survival_90,
    arg_max(survival, time_days) FILTER (time_days <= 365) AS survival_365,
    min(time_days) FILTER (survival <= 0.500000001) AS median_days
FROM compared_curves
WHERE comparison IN ('fixed_horizon', 'last_seen_horizon', 'open_ended')
GROUP BY comparison, arm
