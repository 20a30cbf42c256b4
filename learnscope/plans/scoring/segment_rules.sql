-- The segment and warning signals of each row of "trials", which holds features and thresholds.
-- The small margin keeps means that are equal as fractions from differing as floats.
WITH signals AS (
    SELECT *, r_score <= 2 AS absent,
           (early_avg_duration * duration_factor - late_avg_duration > 1e-11) IS TRUE
               AS shorter_sessions,
           (early_avg_rating - late_avg_rating - 0.5 > 1e-11) IS TRUE AS falling_ratings
    FROM trials
)
SELECT *, coalesce(
    if(least(r_score, f_score) >= 4 AND avg_completion_rate >= champion_completion
       AND engagement_ratio >= 1, 'Champion', NULL),
    if(f_score >= 3 AND avg_completion_rate < loyal_completion, 'Collector', NULL),
    if(f_score >= 3 AND (absent OR shorter_sessions OR falling_ratings), 'At Risk', NULL),
    if(least(r_score, f_score) >= 3 AND avg_completion_rate >= loyal_completion, 'Loyal', NULL),
    if(r_score = 5 AND f_score <= 2, 'New', 'Hibernating')) AS segment
FROM signals
