-- Every patient's follow-up under each rule.
-- uses: followup_fixed_horizon, followup_last_seen_horizon, followup_open_ended
SELECT 'fixed_horizon' AS followup_rule, * FROM followup_fixed_horizon
UNION ALL SELECT 'last_seen_horizon', * FROM followup_last_seen_horizon
UNION ALL SELECT 'open_ended', * FROM followup_open_ended
