-- The segment rules applied to every buyer under the standard thresholds.
WITH trials AS (
    SELECT *, 0.75 AS champion_completion, 0.55 AS loyal_completion, 0.75 AS duration_factor
    FROM ${customer_features}
)
SELECT * FROM ${segment_rules}
