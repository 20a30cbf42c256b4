-- Counted from the end, the first of two tiles takes the middle row of an odd number.
WITH sessions AS (
    SELECT customer_id, login_duration,
           ntile(2) OVER (PARTITION BY customer_id
                          ORDER BY login_date DESC NULLS FIRST, login_id DESC) = 1 AS is_late
    FROM logins
)
SELECT customer_id, avg(login_duration) FILTER (NOT is_late) AS early_avg_duration,
       avg(login_duration) FILTER (is_late) AS late_avg_duration
FROM sessions GROUP BY ALL
