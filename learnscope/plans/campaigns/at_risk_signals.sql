SELECT customer_id, segment, days_since_last_purchase, absent, shorter_sessions, falling_ratings
FROM ${standard_segments}
WHERE f_score >= 3 AND (absent OR shorter_sessions OR falling_ratings)
