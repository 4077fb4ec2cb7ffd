-- Patients kept and lost by each follow-up rule.
-- uses: followup_by_rule
SELECT followup_rule,
    count(patient_id) AS n_before,
    count(patient_id) FILTER (time_days IS NULL) AS n_missing,
    count(*) FILTER (time_days < 0) AS n_negative,
    count(*) FILTER (time_days = 0) AS n_zero,
    count(*) FILTER (time_days >= 0) AS n_after,
    n_before - n_after AS n_removed
FROM (SELECT unnest(['fixed_horizon', 'last_seen_horizon', 'open_ended']) AS followup_rule)
LEFT JOIN followup_by_rule USING (followup_rule)
GROUP BY followup_rule
