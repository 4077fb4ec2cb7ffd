-- Arm by outcome cells of the two-arm comparisons, with the corrected chi-square test.
-- uses: compared_outcomes
WITH arms AS (SELECT comparison, arm, count(*) AS arm_total FROM compared_outcomes GROUP BY ALL),
outcomes AS (SELECT comparison, event, count(*) AS outcome_total FROM compared_outcomes GROUP BY ALL),
counts AS (SELECT comparison, arm, event, count(*) AS patients FROM compared_outcomes GROUP BY ALL),
cells AS (
    SELECT comparison, arm, event, coalesce(patients, 0) AS observed,
        arm_total * outcome_total / sum(patients) OVER (PARTITION BY comparison) AS expected,
        (count(*) OVER (PARTITION BY comparison) = 4)::INT AS dof
    FROM arms JOIN outcomes USING (comparison) LEFT JOIN counts USING (comparison, arm, event)
    WHERE comparison IN ('icu', 'cv_in_icu', 'cv_outside_icu')
),
tests AS (
    SELECT * EXCLUDE (dof),
        dof * sum(greatest(abs(observed - expected) - 0.5, 0) ** 2 / expected) OVER (PARTITION BY comparison)
            AS statistic,
        dof
    FROM cells
)
SELECT *, list_avg([exp(-statistic / 2 / sin((step + 0.5) * pi() / 100000) ** 2) FOR step IN range(50000)]) AS p_value
FROM tests
